WITH events AS (
  SELECT event_id, event_ts FROM pos_changes QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_ts) = 1
),
clocks AS (
  SELECT store_id, terminal_id, epoch_us(event_ts) - epoch_us(recorded_ts) AS off
  FROM events JOIN pos_journal USING (event_id) WHERE event_ts IS NOT NULL
),
winners AS (
  SELECT * FROM pos_changes WHERE transaction_id IS NOT NULL AND op IS NOT NULL AND op_seq IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY op_seq DESC, event_id NULLS LAST, arrival_ts) = 1
),
misplaced AS (
  SELECT j.store_id, j.terminal_id, count(*) AS sales,
         round(sum(quantity * CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(27,18))), 2) AS revenue
  FROM winners w JOIN pos_journal j USING (event_id)
  WHERE op <> 'DELETE' AND time_bucket(INTERVAL 5 MINUTE, event_ts, TIMESTAMP '1970-01-01')
                        <> time_bucket(INTERVAL 5 MINUTE, recorded_ts, TIMESTAMP '1970-01-01')
  GROUP BY ALL
)
SELECT store_id, terminal_id, count(*) AS changes, median(off) / 1e6 AS median_offset_seconds,
       count(*) FILTER (off < -86400000000) AS resets,
       coalesce(any_value(m.sales), 0) AS misplaced_sales, CAST(coalesce(any_value(m.revenue), 0) AS DOUBLE) AS misplaced_revenue
FROM clocks LEFT JOIN misplaced m USING (store_id, terminal_id) GROUP BY store_id, terminal_id
