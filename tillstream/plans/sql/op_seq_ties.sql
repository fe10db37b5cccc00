WITH v AS (SELECT * FROM pos_changes WHERE transaction_id IS NOT NULL AND op IS NOT NULL AND op_seq IS NOT NULL), top AS (SELECT transaction_id, max(op_seq) AS op_seq FROM v GROUP BY transaction_id)
SELECT transaction_id, op_seq, CAST(count(DISTINCT event_id) AS BIGINT) AS events, min(event_id) AS winner_event_id
FROM v JOIN top USING (transaction_id, op_seq) GROUP BY ALL HAVING count(DISTINCT event_id) >= 2
