WITH received AS (
  SELECT * FROM pos_changes QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_ts) = 1
)
SELECT event_id, 'log' AS missing_from, NULL AS transaction_id, store_id, terminal_id, cashier_id, recorded_ts AS changed_at
FROM pos_journal WHERE event_id NOT IN (SELECT event_id FROM pos_changes)
UNION ALL
SELECT event_id, 'journal', transaction_id, store_id, NULL, NULL, event_ts
FROM received WHERE event_id NOT IN (SELECT event_id FROM pos_journal)
