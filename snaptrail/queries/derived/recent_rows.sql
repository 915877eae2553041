-- The rows after the cutoff, with their date.
SELECT *, snapshot_ts::DATE AS day
FROM {{history_since}}
