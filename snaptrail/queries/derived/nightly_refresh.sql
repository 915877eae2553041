WITH loaded AS {{incremental_sync}}
SELECT * FROM (
    WITH dataset_history AS (FROM loaded)
    SELECT * FROM {{derived_rows}}
)
