WITH winners AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY op_seq DESC, event_id ASC NULLS LAST, op, event_ts, store_id, product_id, quantity, unit_price, payment_type) AS rn
    FROM (SELECT * FROM pos_changes WHERE transaction_id IS NOT NULL AND op IS NOT NULL AND op_seq IS NOT NULL)
  ) WHERE rn = 1
),
d AS (SELECT transaction_id, max(op_seq) AS delete_op_seq FROM (SELECT * FROM pos_changes WHERE transaction_id IS NOT NULL AND op IS NOT NULL AND op_seq IS NOT NULL) WHERE op = 'DELETE' GROUP BY transaction_id)
SELECT transaction_id, delete_op_seq, w.op_seq AS winner_op_seq, w.op AS winner_op
FROM d JOIN winners w USING (transaction_id) WHERE w.op <> 'DELETE' AND w.op_seq > delete_op_seq
