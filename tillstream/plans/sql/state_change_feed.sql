WITH rows AS (
  SELECT * FROM pos_state
  UNION ALL BY NAME
  SELECT *, date_trunc('hour', arrival_ts) AS batch_start FROM pos_changes
  WHERE transaction_id IS NOT NULL AND op IS NOT NULL AND op_seq IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY op_seq DESC, event_id NULLS LAST, arrival_ts NULLS FIRST) AS place FROM rows
),
batches AS (SELECT transaction_id, batch_start, min(place) AS best FROM ranked GROUP BY ALL),
states AS (
  SELECT transaction_id, batch_start,
         min(best) OVER (PARTITION BY transaction_id ORDER BY batch_start NULLS FIRST) AS after,
         min(best) OVER (PARTITION BY transaction_id ORDER BY batch_start NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM batches
),
changes AS (
  SELECT s.batch_start, a.* EXCLUDE (batch_start), coalesce(b.op <> 'DELETE', false) AS was_live, a.op <> 'DELETE' AS is_live
  FROM states s JOIN ranked a ON a.transaction_id = s.transaction_id AND a.place = s.after
  LEFT JOIN ranked b ON b.transaction_id = s.transaction_id AND b.place = s.before
  WHERE s.batch_start IS NOT NULL AND s.after IS DISTINCT FROM s.before
)
SELECT batch_start, CASE WHEN NOT was_live THEN 'inserted' WHEN is_live THEN 'updated' ELSE 'removed' END AS change,
       event_id, transaction_id, op, op_seq, event_ts, store_id, product_id, quantity, unit_price, payment_type
FROM changes WHERE was_live OR is_live
