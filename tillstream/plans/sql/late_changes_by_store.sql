SELECT store_id, CAST(event_ts AS DATE) AS change_date, CAST(count(*) AS BIGINT) AS changes,
  CAST(count(*) FILTER (WHERE late > 0) AS BIGINT) AS late_changes,
  max(late) FILTER (WHERE late > 0) AS max_lateness_s
FROM (
  SELECT store_id, event_ts,
    (epoch_us(arrival_ts) - epoch_us(time_bucket(INTERVAL 5 MINUTE, event_ts, TIMESTAMP '1970-01-01') + INTERVAL 5 MINUTE)) / 1000000.0 AS late
  FROM pos_changes WHERE event_ts IS NOT NULL
) GROUP BY ALL
