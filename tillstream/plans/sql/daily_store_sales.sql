WITH winners AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY op_seq DESC, event_id ASC NULLS LAST, op, event_ts, store_id, product_id, quantity, unit_price, payment_type) AS rn
    FROM (SELECT * FROM pos_changes WHERE transaction_id IS NOT NULL AND op IS NOT NULL AND op_seq IS NOT NULL)
  ) WHERE rn = 1
)
SELECT CAST(event_ts AS DATE) AS sale_date, store_id, CAST(round(sum(quantity * CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(27,18))), 2) AS DOUBLE) AS total_revenue,
  CAST(sum(quantity) AS BIGINT) AS total_units, CAST(count(*) AS BIGINT) AS transaction_count
FROM winners WHERE op <> 'DELETE' AND event_ts IS NOT NULL GROUP BY ALL
