WITH winners AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY op_seq DESC, event_id ASC NULLS LAST, op, event_ts, store_id, product_id, quantity, unit_price, payment_type) AS rn
    FROM (SELECT * FROM pos_changes WHERE transaction_id IS NOT NULL AND op IS NOT NULL AND op_seq IS NOT NULL)
  ) WHERE rn = 1
)
SELECT transaction_id, event_id, op, op_seq, CASE WHEN op = 'DELETE' THEN 'delete' ELSE 'upsert' END AS action FROM winners
