WITH winners AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY op_seq DESC, event_id ASC NULLS LAST, op, event_ts, store_id, product_id, quantity, unit_price, payment_type) AS rn
    FROM (SELECT * FROM pos_changes WHERE transaction_id IS NOT NULL AND op IS NOT NULL AND op_seq IS NOT NULL)
  ) WHERE rn = 1
),
firsts AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY op_seq ASC, event_id ASC NULLS LAST, op, event_ts, store_id, product_id, quantity, unit_price, payment_type) AS rn FROM (SELECT * FROM pos_changes WHERE transaction_id IS NOT NULL AND op IS NOT NULL AND op_seq IS NOT NULL)) WHERE rn = 1)
SELECT w.transaction_id, w.store_id,
  time_bucket(INTERVAL 5 MINUTE, f.event_ts, TIMESTAMP '1970-01-01') AS first_window_start,
  time_bucket(INTERVAL 5 MINUTE, w.event_ts, TIMESTAMP '1970-01-01') AS final_window_start
FROM winners w JOIN firsts f USING (transaction_id)
WHERE w.op <> 'DELETE' AND w.event_ts IS NOT NULL AND f.event_ts IS NOT NULL
  AND time_bucket(INTERVAL 5 MINUTE, f.event_ts, TIMESTAMP '1970-01-01') <> time_bucket(INTERVAL 5 MINUTE, w.event_ts, TIMESTAMP '1970-01-01')
