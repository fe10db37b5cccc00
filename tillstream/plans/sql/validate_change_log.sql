SELECT rule, CAST(violations AS BIGINT) AS violations FROM (
  SELECT count(*) FILTER (WHERE event_id IS NULL) AS null_event_id,
         count(*) FILTER (WHERE transaction_id IS NULL) AS null_transaction_id,
         count(*) FILTER (WHERE op IS NULL) AS null_op,
         count(*) FILTER (WHERE op_seq IS NULL) AS null_op_seq,
         count(*) FILTER (WHERE event_ts IS NULL) AS null_event_ts,
         count(*) FILTER (WHERE store_id IS NULL) AS null_store_id,
         count(*) FILTER (WHERE product_id IS NULL) AS null_product_id,
         count(*) FILTER (WHERE quantity IS NULL) AS null_quantity,
         count(*) FILTER (WHERE unit_price IS NULL) AS null_unit_price,
         count(*) FILTER (WHERE op IS NOT NULL AND op NOT IN ('INSERT', 'UPDATE', 'DELETE')) AS unknown_op
  FROM pos_changes) UNPIVOT (violations FOR rule IN (*))
