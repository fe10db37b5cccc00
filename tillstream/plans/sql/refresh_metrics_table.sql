WITH live AS (SELECT * FROM pos_state WHERE op <> 'DELETE'),
buckets AS (
  SELECT time_bucket(INTERVAL 5 MINUTE, event_ts, TIMESTAMP '1970-01-01') AS window_start, store_id,
         round(sum(quantity * CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(27,18))), 2) AS revenue,
         CAST(sum(quantity) AS BIGINT) AS total_units, CAST(count(*) AS BIGINT) AS transaction_count
  FROM live WHERE event_ts IS NOT NULL GROUP BY ALL
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, store_id, CAST(revenue AS DOUBLE) AS total_revenue,
  total_units, transaction_count FROM buckets
