SELECT *, CASE WHEN transaction_id IS NULL THEN 'null_transaction_id' WHEN op IS NULL THEN 'null_op' ELSE 'null_op_seq' END AS reason
FROM pos_changes WHERE transaction_id IS NULL OR op IS NULL OR op_seq IS NULL
