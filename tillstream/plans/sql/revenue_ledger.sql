WITH everything AS (
  SELECT * EXCLUDE (arrival_ts), arrival_ts, CAST(arrival_ts AT TIME ZONE 'UTC' AS DATE) AS day FROM pos_changes
  WHERE transaction_id IS NOT NULL AND op IS NOT NULL AND op_seq IS NOT NULL
  UNION ALL BY NAME SELECT *, NULL::TIMESTAMPTZ AS arrival_ts, DATE '0001-01-01' AS day FROM pos_state
),
ranked AS (
  SELECT transaction_id, day, store_id, op <> 'DELETE' AS live,
         coalesce(round(quantity * CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(27,18)), 2), 0) AS revenue,
         row_number() OVER (PARTITION BY transaction_id ORDER BY op_seq DESC, event_id, arrival_ts NULLS FIRST) AS place
  FROM everything
),
days AS (SELECT DISTINCT transaction_id, day FROM ranked WHERE day > DATE '0001-01-01'),
winners AS (
  SELECT d.transaction_id, d.day, min(r.place) FILTER (r.day < d.day) AS before, min(r.place) AS after
  FROM days d JOIN ranked r ON r.transaction_id = d.transaction_id AND r.day <= d.day GROUP BY ALL
),
moves AS (
  SELECT w.day, w.transaction_id, coalesce(o.live, false) AS was, n.live AS now,
         o.store_id AS old_store, o.revenue AS old_revenue, n.store_id AS new_store, n.revenue AS new_revenue
  FROM winners w JOIN ranked n ON n.transaction_id = w.transaction_id AND n.place = w.after
  LEFT JOIN ranked o ON o.transaction_id = w.transaction_id AND o.place = w.before
  WHERE w.before IS DISTINCT FROM w.after
),
lines AS (
  SELECT day, transaction_id, was, now, new_store AS store_id, new_revenue AS amount FROM moves WHERE now
  UNION ALL SELECT day, transaction_id, was, now, old_store, -old_revenue FROM moves WHERE was
)
SELECT day AS posting_date, store_id, CASE WHEN was AND now THEN 'correction' WHEN now THEN 'sale' ELSE 'void' END AS entry,
       CAST(sum(amount) AS DOUBLE) AS amount, count(DISTINCT transaction_id) AS transactions
FROM lines GROUP BY ALL
