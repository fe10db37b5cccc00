SELECT CAST(count(DISTINCT transaction_id) AS BIGINT) AS keys FROM pos_changes
