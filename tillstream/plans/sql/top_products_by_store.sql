WITH winners AS (
  SELECT * FROM pos_changes WHERE transaction_id IS NOT NULL AND op IS NOT NULL AND op_seq IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY op_seq DESC, event_id NULLS LAST, arrival_ts) = 1
),
products AS (
  SELECT store_id, product_id,
         CAST(round(sum(quantity * CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(27,18))), 2) AS DOUBLE) AS total_revenue,
         CAST(sum(quantity) AS BIGINT) AS total_units
  FROM winners WHERE op <> 'DELETE' AND product_id IS NOT NULL GROUP BY ALL
)
SELECT store_id, CAST(row_number() OVER (PARTITION BY store_id ORDER BY total_revenue DESC NULLS LAST, product_id) AS INTEGER) AS rank,
       product_id, total_revenue, total_units
FROM products QUALIFY rank <= 5
