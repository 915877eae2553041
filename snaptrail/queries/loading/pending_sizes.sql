-- The load plan with the number of rows that each snapshot's export has.
SELECT
    *,
    (SELECT count(*) FROM snapshot_rows WHERE snapshot_hash = plan.snapshot_hash) AS source_rows
FROM {{load_plan}} AS plan
