WITH times AS (
  SELECT DISTINCT store_id, CAST(event_ts AS DATE) AS event_date, event_ts FROM pos_changes
  WHERE store_id IS NOT NULL AND event_ts IS NOT NULL
),
gaps AS (
  SELECT *, lead(event_ts) OVER (PARTITION BY store_id, event_date ORDER BY event_ts) AS silence_end FROM times
)
SELECT event_date, store_id, event_ts AS silence_start, silence_end,
       (epoch_us(silence_end) - epoch_us(event_ts)) // 1000000 AS silence_seconds
FROM gaps WHERE silence_end IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY store_id, event_date ORDER BY silence_end - event_ts DESC, event_ts) = 1
