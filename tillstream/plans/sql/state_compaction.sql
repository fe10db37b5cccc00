WITH rows AS (
  SELECT * FROM pos_state UNION ALL BY NAME SELECT * FROM pos_state_history
)
SELECT event_id, transaction_id, op, op_seq, event_ts, store_id, product_id, quantity, unit_price, payment_type,
       count(batch_id) OVER (PARTITION BY transaction_id) AS history_rows
FROM rows
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY op_seq DESC, event_id, batch_id NULLS FIRST) = 1
