SELECT * FROM pos_changes WHERE transaction_id = (
  SELECT transaction_id FROM (SELECT * FROM pos_changes WHERE transaction_id IS NOT NULL AND op IS NOT NULL AND op_seq IS NOT NULL) WHERE op = 'UPDATE' ORDER BY event_id NULLS LAST LIMIT 1)
ORDER BY op_seq NULLS LAST, event_id NULLS LAST, arrival_ts NULLS LAST
