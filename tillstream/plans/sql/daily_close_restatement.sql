WITH valid AS (
  SELECT *, CAST(event_ts AS DATE) AS sale_date, quantity * CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(27,18)) AS amount
  FROM pos_changes WHERE transaction_id IS NOT NULL AND op IS NOT NULL AND op_seq IS NOT NULL
),
final AS (
  SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY op_seq DESC, event_id NULLS LAST, arrival_ts) = 1
),
days AS (SELECT DISTINCT sale_date AS day FROM valid WHERE sale_date IS NOT NULL),
closing AS (
  SELECT * FROM days JOIN valid ON arrival_ts < CAST(day + 1 AS TIMESTAMP) AT TIME ZONE 'UTC'
  QUALIFY row_number() OVER (PARTITION BY day, transaction_id ORDER BY op_seq DESC, event_id NULLS LAST, arrival_ts) = 1
),
counted AS (
  SELECT sale_date, store_id, amount, false AS closing FROM final WHERE op <> 'DELETE' AND sale_date IS NOT NULL
  UNION ALL SELECT sale_date, store_id, amount, true FROM closing WHERE op <> 'DELETE' AND sale_date = day
)
SELECT sale_date, store_id,
       CAST(round(sum(amount) FILTER (closing), 2) AS DOUBLE) AS closing_revenue,
       CAST(round(sum(amount) FILTER (NOT closing), 2) AS DOUBLE) AS final_revenue,
       count(*) FILTER (closing) AS closing_transactions,
       count(*) FILTER (NOT closing) AS final_transactions
FROM counted GROUP BY ALL
