WITH winners AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY op_seq DESC, event_id ASC NULLS LAST, op, event_ts, store_id, product_id, quantity, unit_price, payment_type) AS rn
    FROM (SELECT * FROM pos_changes WHERE transaction_id IS NOT NULL AND op IS NOT NULL AND op_seq IS NOT NULL)
  ) WHERE rn = 1
),
live AS (SELECT * FROM winners WHERE op <> 'DELETE'),
buckets AS (
  SELECT time_bucket(INTERVAL 5 MINUTE, event_ts, TIMESTAMP '1970-01-01') AS window_start, store_id,
         round(sum(quantity * CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(27,18))), 2) AS revenue,
         CAST(sum(quantity) AS BIGINT) AS total_units, CAST(count(*) AS BIGINT) AS transaction_count
  FROM live WHERE event_ts IS NOT NULL GROUP BY ALL
),
metrics AS (
  SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, store_id,
         CAST(revenue AS DOUBLE) AS total_revenue, total_units, transaction_count FROM buckets
)
SELECT * FROM metrics ORDER BY window_start, store_id NULLS LAST LIMIT 10
