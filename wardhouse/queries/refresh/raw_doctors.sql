-- uses: ingest_feed_files
SELECT field_1 AS doctor_id, field_2 AS doctor_name, field_3 AS specialization, load_ts, source_file
FROM ingest_feed_files
WHERE feed = 'doctors'
