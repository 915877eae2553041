SELECT
    id,
    domain,
    name,
    first_seen,
    last_seen,
    last_seen = (SELECT max(snapshot_ts) FROM dataset_history) AS exists_in_latest
FROM {{entity_bounds}}
JOIN {{last_rows}} USING (id)
