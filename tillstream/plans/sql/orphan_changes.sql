SELECT transaction_id, CAST(count(DISTINCT event_id) AS BIGINT) AS changes, min(op_seq) AS min_op_seq
FROM (SELECT * FROM pos_changes WHERE transaction_id IS NOT NULL AND op IS NOT NULL AND op_seq IS NOT NULL) GROUP BY transaction_id
HAVING count(*) FILTER (WHERE op = 'INSERT') = 0 AND transaction_id NOT IN (SELECT transaction_id FROM pos_state)
