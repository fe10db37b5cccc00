SELECT * FROM pos_state WHERE op <> 'DELETE'
