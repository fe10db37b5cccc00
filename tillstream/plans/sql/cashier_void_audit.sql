WITH winners AS (
  SELECT event_id, op = 'DELETE' AS void, quantity * CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(27,18)) AS amount
  FROM pos_changes WHERE transaction_id IS NOT NULL AND op IS NOT NULL AND op_seq IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY op_seq DESC, event_id NULLS LAST, arrival_ts) = 1
),
entered AS (SELECT w.void, w.amount, j.store_id, j.cashier_id FROM winners w LEFT JOIN pos_journal j USING (event_id)),
stores AS (SELECT store_id, count(*) FILTER (void) / count(*) AS store_void_rate FROM entered GROUP BY store_id)
SELECT e.store_id, e.cashier_id, count(*) AS transactions, count(*) FILTER (e.void) AS voids,
       CAST(coalesce(round(sum(e.amount) FILTER (e.void), 2), 0) AS DOUBLE) AS voided_revenue,
       count(*) FILTER (e.void) / count(*) AS void_rate, any_value(s.store_void_rate) AS store_void_rate
FROM entered e JOIN stores s ON e.store_id IS NOT DISTINCT FROM s.store_id
GROUP BY e.store_id, e.cashier_id
