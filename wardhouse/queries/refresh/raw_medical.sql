-- uses: ingest_feed_files
SELECT field_1 AS record_id, field_2 AS patient_id, field_3 AS disease, field_4 AS severity,
       field_5 AS chronic_flag, load_ts, source_file
FROM ingest_feed_files
WHERE feed = 'medical'
