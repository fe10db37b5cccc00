WITH valid AS (SELECT * FROM pos_changes WHERE transaction_id IS NOT NULL AND op IS NOT NULL AND op_seq IS NOT NULL),
known AS (
  SELECT * FROM (
    SELECT * FROM valid WHERE arrival_ts < TIMESTAMPTZ '2026-06-24 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY op_seq DESC, event_id NULLS LAST, arrival_ts) = 1
  ) WHERE op <> 'DELETE' AND store_id IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL AND event_ts < '2026-06-24'
),
final AS (
  SELECT * FROM (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY op_seq DESC, event_id NULLS LAST, arrival_ts) = 1
  ) WHERE op <> 'DELETE' AND event_ts >= '2026-06-24' AND event_ts < '2026-07-01'
),
pairs AS (
  SELECT store_id, product_id, coalesce(sum(quantity) FILTER (event_ts >= '2026-06-17'), 0) AS previous_units,
         coalesce(sum(quantity) FILTER (event_ts >= '2026-05-27'), 0) AS recent_units
  FROM known GROUP BY ALL
),
stores AS (SELECT store_id, sum(recent_units) AS store_units FROM pairs GROUP BY ALL),
products AS (SELECT product_id, sum(recent_units) AS product_units FROM pairs GROUP BY ALL),
everyone AS (
  SELECT (SELECT sum(recent_units) FROM pairs) AS total,
         (SELECT date_diff('day', min(event_ts)::DATE, DATE '2026-06-24') FROM known WHERE event_ts >= '2026-05-27') AS days
),
actual AS (SELECT store_id, product_id, sum(quantity) AS actual_units FROM final GROUP BY ALL)
SELECT store_id, product_id, CAST(previous_units AS BIGINT) AS previous_units,
       CAST(coalesce(actual_units, 0) AS BIGINT) AS actual_units,
       greatest(0, coalesce(7 * (recent_units + store_units * product_units / total * 28 / days) / (days + 28), 0))::DOUBLE AS forecast_units
FROM pairs JOIN stores USING (store_id) JOIN products USING (product_id) LEFT JOIN actual USING (store_id, product_id), everyone
