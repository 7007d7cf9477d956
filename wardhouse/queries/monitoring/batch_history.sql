-- uses: all_raw_rows
WITH batched AS (
    SELECT *,
           date_trunc('minute', load_ts) AS batch_start,
           date_trunc('minute', min(load_ts) OVER (PARTITION BY feed, record_id)) AS first_batch
    FROM all_raw_rows
)
SELECT batch_start,
       feed,
       count(*) AS row_count,
       count(DISTINCT source_file) AS file_count,
       count(DISTINCT record_id) FILTER (batch_start = first_batch) AS new_keys,
       count(*) FILTER (logged) AS error_rows
FROM batched
GROUP BY ALL
ORDER BY batch_start DESC, feed
