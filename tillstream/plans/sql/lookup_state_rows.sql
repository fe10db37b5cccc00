SELECT * FROM pos_state WHERE transaction_id IN (SELECT transaction_id FROM pos_changes)
