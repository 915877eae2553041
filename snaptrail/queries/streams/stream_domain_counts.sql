SELECT
    snapshot_ts::DATE AS day,
    domain,
    count(*) AS row_count,
    count(*) - count(id) AS null_id_rows,
    count(DISTINCT id) AS datasets
FROM dataset_history
GROUP BY ALL
