SELECT * FROM pos_changes WHERE op IN ('UPDATE')
