WITH winners AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY op_seq DESC, event_id ASC NULLS LAST, op, event_ts, store_id, product_id, quantity, unit_price, payment_type) AS rn
    FROM (SELECT * FROM pos_changes WHERE transaction_id IS NOT NULL AND op IS NOT NULL AND op_seq IS NOT NULL)
  ) WHERE rn = 1
),
hist AS (SELECT DISTINCT transaction_id, event_id, op, op_seq, quantity, event_ts FROM (SELECT * FROM pos_changes WHERE transaction_id IS NOT NULL AND op IS NOT NULL AND op_seq IS NOT NULL)
  WHERE transaction_id IN (SELECT transaction_id FROM (SELECT * FROM pos_changes WHERE transaction_id IS NOT NULL AND op IS NOT NULL AND op_seq IS NOT NULL) WHERE op = 'UPDATE'))
SELECT h.*, CASE WHEN w.op = 'DELETE' THEN NULL ELSE w.quantity END AS resolved_quantity
FROM hist h LEFT JOIN winners w USING (transaction_id)
