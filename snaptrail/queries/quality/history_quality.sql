WITH payloads AS (SELECT *, count(*) AS copies FROM dataset_history GROUP BY ALL),
rivalled AS (
    SELECT *, count(*) OVER (PARTITION BY snapshot_hash, snapshot_tag, snapshot_ts, id) AS variants
    FROM payloads
)
SELECT
    snapshot_hash,
    snapshot_tag,
    snapshot_ts,
    sum(copies)::BIGINT AS row_count,
    sum(if(id IS NULL, copies, 0))::BIGINT AS null_id_rows,
    sum(if(domain IS NULL, copies, 0))::BIGINT AS null_domain_rows,
    count(DISTINCT id) AS id_count,
    sum(copies - 1)::BIGINT AS repeated_rows,
    count(DISTINCT id) FILTER (variants > 1) AS conflicting_ids,
    sum(if(updated_at > snapshot_ts OR created_at > snapshot_ts, copies, 0))::BIGINT AS future_rows
FROM rivalled
GROUP BY ALL
