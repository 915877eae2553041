SELECT snapshot_hash
FROM export_tasks
GROUP BY snapshot_hash
HAVING count(*) >= 3
    AND NOT list_contains(list(status ORDER BY started, task_id)[:3], 'SUCCESS')
