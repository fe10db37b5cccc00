WITH winners AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY op_seq DESC, event_id ASC NULLS LAST, op, event_ts, store_id, product_id, quantity, unit_price, payment_type) AS rn
    FROM (SELECT * FROM pos_changes WHERE transaction_id IS NOT NULL AND op IS NOT NULL AND op_seq IS NOT NULL)
  ) WHERE rn = 1
),
raw AS (SELECT CAST(count(*) AS BIGINT) AS events,
  CAST(count(*) FILTER (WHERE transaction_id IS NULL OR op IS NULL OR op_seq IS NULL) AS BIGINT) AS rejected,
  CAST(count(*) FILTER (WHERE transaction_id IS NOT NULL AND op IS NOT NULL AND op_seq IS NOT NULL AND op = 'UPDATE') AS BIGINT) AS corrections
  FROM pos_changes),
w AS (SELECT CAST(count(*) AS BIGINT) AS keys_seen, CAST(count(*) FILTER (WHERE op <> 'DELETE') AS BIGINT) AS live_keys FROM winners)
SELECT events, rejected, keys_seen, live_keys, keys_seen - live_keys AS voided_keys, corrections FROM raw, w
