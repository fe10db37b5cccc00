WITH merged AS (
  SELECT event_id, transaction_id, op, op_seq, event_ts, store_id, product_id, quantity, unit_price, payment_type FROM pos_state
  UNION ALL SELECT event_id, transaction_id, op, op_seq, event_ts, store_id, product_id, quantity, unit_price, payment_type FROM (SELECT * FROM pos_changes WHERE transaction_id IS NOT NULL AND op IS NOT NULL AND op_seq IS NOT NULL)
),
state AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY op_seq DESC, event_id ASC NULLS LAST, op, event_ts, store_id, product_id, quantity, unit_price, payment_type) AS rn FROM merged
  ) WHERE rn = 1
)
SELECT event_id, transaction_id, op, op_seq, event_ts, store_id, product_id, quantity, unit_price, payment_type FROM state
