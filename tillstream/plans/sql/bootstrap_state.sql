WITH first_batch AS (
  SELECT * FROM pos_changes
  WHERE date_trunc('hour', arrival_ts AT TIME ZONE 'UTC') = (SELECT min(date_trunc('hour', arrival_ts AT TIME ZONE 'UTC')) FROM pos_changes)
    AND transaction_id IS NOT NULL AND op IS NOT NULL AND op_seq IS NOT NULL
),
winners AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY op_seq DESC, event_id ASC NULLS LAST, op, event_ts, store_id, product_id, quantity, unit_price, payment_type) AS rn FROM first_batch
  ) WHERE rn = 1
)
SELECT event_id, transaction_id, op, op_seq, event_ts, store_id, product_id, quantity, unit_price, payment_type FROM winners WHERE op <> 'DELETE'
