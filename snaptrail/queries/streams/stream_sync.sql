SELECT * FROM {{pending_rows}}
