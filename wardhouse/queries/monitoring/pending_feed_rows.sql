-- uses: all_raw_rows
SELECT feed, record_id, source_file, load_ts
FROM all_raw_rows
QUALIFY epoch(min(load_ts) OVER (PARTITION BY feed, source_file)) >= epoch(TIMESTAMP '2026-09-01')
