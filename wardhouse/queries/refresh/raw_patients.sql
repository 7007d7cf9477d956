-- uses: ingest_feed_files
SELECT field_1 AS patient_id, field_2 AS name, field_3 AS gender, field_4 AS age, field_5 AS city,
       load_ts, source_file
FROM ingest_feed_files
WHERE feed = 'patients'
