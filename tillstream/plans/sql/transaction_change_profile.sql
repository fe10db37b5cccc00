WITH winners AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY op_seq DESC, event_id ASC NULLS LAST, op, event_ts, store_id, product_id, quantity, unit_price, payment_type) AS rn
    FROM (SELECT * FROM pos_changes WHERE transaction_id IS NOT NULL AND op IS NOT NULL AND op_seq IS NOT NULL)
  ) WHERE rn = 1
),
k AS (SELECT transaction_id, CAST(count(DISTINCT event_id) AS BIGINT) AS changes, CAST(count(*) AS BIGINT) AS deliveries,
  min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts FROM (SELECT * FROM pos_changes WHERE transaction_id IS NOT NULL AND op IS NOT NULL AND op_seq IS NOT NULL) GROUP BY transaction_id)
SELECT transaction_id, changes, deliveries, w.op AS final_op, w.op_seq AS final_op_seq, w.op <> 'DELETE' AS is_live,
  first_event_ts, last_event_ts FROM k JOIN winners w USING (transaction_id)
