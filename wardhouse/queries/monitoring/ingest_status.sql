-- uses: all_raw_rows, staged_file_listing
WITH waiting AS (
    FROM staged_file_listing f
    ANTI JOIN all_raw_rows r ON r.feed = f.feed AND r.source_file = f.path
)
SELECT name AS feed,
       (SELECT count(*) FROM all_raw_rows WHERE feed = name) AS loaded_rows,
       (SELECT count(DISTINCT source_file) FROM all_raw_rows WHERE feed = name) AS loaded_files,
       (SELECT max(load_ts) FROM all_raw_rows WHERE feed = name) AS last_load_ts,
       (SELECT count(*) FROM staged_file_listing WHERE feed = name) AS landed_files,
       (SELECT count(*) FROM waiting WHERE feed = name) AS pending_files,
       (SELECT min(modified_at) FROM waiting WHERE feed = name) AS oldest_pending_at
FROM unnest(['patients', 'doctors', 'appointments', 'billing', 'medical']) AS feeds (name)
