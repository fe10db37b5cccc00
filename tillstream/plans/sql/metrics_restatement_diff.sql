WITH merged AS (
  SELECT event_id, transaction_id, op, op_seq, event_ts, store_id, product_id, quantity, unit_price, payment_type FROM pos_state
  UNION ALL
  SELECT event_id, transaction_id, op, op_seq, event_ts, store_id, product_id, quantity, unit_price, payment_type FROM pos_changes WHERE transaction_id IS NOT NULL AND op IS NOT NULL AND op_seq IS NOT NULL
),
state AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY op_seq DESC, event_id ASC NULLS LAST, op, event_ts, store_id, product_id, quantity, unit_price, payment_type) AS rn FROM merged
  ) WHERE rn = 1
),
b AS (SELECT time_bucket(INTERVAL 5 MINUTE, event_ts, TIMESTAMP '1970-01-01') AS window_start, store_id,
         round(sum(quantity * CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(27,18))), 2) AS revenue,
         CAST(sum(quantity) AS BIGINT) AS units, CAST(count(*) AS BIGINT) AS n
  FROM pos_state WHERE op <> 'DELETE' AND event_ts IS NOT NULL GROUP BY ALL),
a AS (SELECT time_bucket(INTERVAL 5 MINUTE, event_ts, TIMESTAMP '1970-01-01') AS window_start, store_id,
         round(sum(quantity * CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(27,18))), 2) AS revenue,
         CAST(sum(quantity) AS BIGINT) AS units, CAST(count(*) AS BIGINT) AS n
  FROM state WHERE op <> 'DELETE' AND event_ts IS NOT NULL GROUP BY ALL)
SELECT coalesce(b.window_start, a.window_start) AS window_start,
  CASE WHEN b.n IS NOT NULL THEN b.store_id ELSE a.store_id END AS store_id,
  CASE WHEN a.n IS NULL THEN 'removed' WHEN b.n IS NULL THEN 'added' ELSE 'changed' END AS change,
  CAST(b.revenue AS DOUBLE) AS revenue_before, CAST(a.revenue AS DOUBLE) AS revenue_after,
  b.units AS units_before, a.units AS units_after, b.n AS count_before, a.n AS count_after
FROM b FULL OUTER JOIN a ON b.window_start = a.window_start AND b.store_id IS NOT DISTINCT FROM a.store_id
WHERE b.n IS NULL OR a.n IS NULL OR b.revenue IS DISTINCT FROM a.revenue OR b.units IS DISTINCT FROM a.units OR b.n <> a.n
