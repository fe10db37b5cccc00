WITH everything AS (
  SELECT * EXCLUDE (arrival_ts), arrival_ts AS since FROM pos_changes
  WHERE transaction_id IS NOT NULL AND op IS NOT NULL AND op_seq IS NOT NULL
  UNION ALL BY NAME SELECT *, NULL::TIMESTAMPTZ AS since FROM pos_state
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY op_seq DESC, event_id, since NULLS FIRST) AS place,
         coalesce(since, '-infinity'::TIMESTAMPTZ) AS at
  FROM everything
)
SELECT * EXCLUDE (place) FROM (
  SELECT v.transaction_id, v.since AS valid_from, min(r.since) FILTER (r.at > v.at AND r.place < v.place) AS valid_to,
         v.event_id, v.op, v.op_seq, v.event_ts, v.store_id, v.product_id, v.quantity, v.unit_price, v.payment_type, v.place
  FROM ranked v JOIN ranked r ON r.transaction_id = v.transaction_id
  GROUP BY ALL HAVING count(*) FILTER (r.at <= v.at AND r.place < v.place) = 0
)
