WITH winners AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY op_seq DESC, event_id ASC NULLS LAST, op, event_ts, store_id, product_id, quantity, unit_price, payment_type) AS rn
    FROM (SELECT * FROM pos_changes WHERE transaction_id IS NOT NULL AND op IS NOT NULL AND op_seq IS NOT NULL)
  ) WHERE rn = 1
)
SELECT store_id, CAST(count(*) AS BIGINT) AS keys, CAST(count(*) FILTER (WHERE op <> 'DELETE') AS BIGINT) AS live_keys,
  CAST(count(*) FILTER (WHERE op = 'DELETE') AS BIGINT) AS voided_keys,
  CAST(count(*) FILTER (WHERE op = 'DELETE') AS DOUBLE) / count(*) AS void_rate
FROM winners GROUP BY store_id
