SELECT * FROM {{entity_lifecycle}}
