WITH winners AS (
  SELECT * FROM pos_changes WHERE transaction_id IS NOT NULL AND op IS NOT NULL AND op_seq IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY op_seq DESC, event_id NULLS LAST, arrival_ts) = 1
)
SELECT transaction_id, op, event_ts, store_id,
       CAST(round(quantity * CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(27,18)), 2) AS DOUBLE) AS revenue
FROM winners WHERE op <> 'DELETE' AND upper(trim(op)) = 'DELETE'
