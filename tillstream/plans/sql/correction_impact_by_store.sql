WITH valid AS (
  SELECT * FROM pos_changes WHERE transaction_id IS NOT NULL AND op IS NOT NULL AND op_seq IS NOT NULL
),
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY transaction_id ORDER BY op_seq DESC, event_id ASC NULLS LAST, op, event_ts, store_id, product_id, quantity, unit_price, payment_type) AS last_rn,
    row_number() OVER (PARTITION BY transaction_id ORDER BY op_seq ASC, event_id ASC NULLS LAST, op, event_ts, store_id, product_id, quantity, unit_price, payment_type) AS first_rn
  FROM valid
),
keyed AS (
  SELECT w.transaction_id, w.store_id, w.op <> 'DELETE' AS live,
    CASE WHEN w.op <> 'DELETE' THEN w.quantity * CAST(CAST(w.unit_price AS VARCHAR) AS DECIMAL(27,18)) END AS res,
    f.quantity * CAST(CAST(f.unit_price AS VARCHAR) AS DECIMAL(27,18)) AS orig
  FROM ranked w JOIN ranked f ON w.transaction_id = f.transaction_id AND f.first_rn = 1
  WHERE w.last_rn = 1 AND w.transaction_id IN (SELECT transaction_id FROM valid WHERE op = 'UPDATE')
)
SELECT store_id, CAST(count(*) AS BIGINT) AS corrected_keys, CAST(count(*) FILTER (WHERE NOT live) AS BIGINT) AS voided_keys,
  CAST(round(coalesce(sum(orig), 0), 2) AS DOUBLE) AS original_revenue,
  CAST(round(coalesce(sum(res), 0), 2) AS DOUBLE) AS resolved_revenue,
  CAST(round(coalesce(sum(res), 0), 2) - round(coalesce(sum(orig), 0), 2) AS DOUBLE) AS revenue_change
FROM keyed GROUP BY store_id
