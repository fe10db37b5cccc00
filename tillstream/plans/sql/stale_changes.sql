SELECT DISTINCT c.event_id, c.transaction_id, c.op, c.op_seq, s.op_seq AS state_op_seq, s.op AS state_op
FROM (SELECT * FROM pos_changes WHERE transaction_id IS NOT NULL AND op IS NOT NULL AND op_seq IS NOT NULL) c JOIN pos_state s USING (transaction_id)
WHERE s.op_seq > c.op_seq OR (s.op_seq = c.op_seq AND s.event_id < c.event_id)
