-- uses: all_raw_rows
WITH ranked AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY feed, record_id ORDER BY date_trunc('minute', load_ts), load_ts DESC, cells
           ) = 1 AS is_kept,
           row_number() OVER (PARTITION BY feed, record_id ORDER BY load_ts DESC, cells) = 1 AS is_newest
    FROM all_raw_rows
    WHERE feed <> 'patients' AND record_id IS NOT NULL AND (feed <> 'medical' OR cells[2] IS NOT NULL)
)
SELECT *
FROM (
    SELECT feed,
           record_id,
           unnest(kept.column_names) AS column_name,
           unnest(kept.cells) AS kept_value,
           unnest(newest.cells) AS newest_value,
           newest.load_ts AS newest_load_ts
    FROM ranked kept
    JOIN ranked newest USING (feed, record_id)
    WHERE kept.is_kept AND newest.is_newest
)
WHERE kept_value IS DISTINCT FROM newest_value
