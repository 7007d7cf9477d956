-- uses: ingest_feed_files
SELECT field_1 AS billing_id,
       field_2 AS patient_id,
       field_3 AS billing_date,
       field_4 AS amount,
       load_ts,
       source_file
FROM ingest_feed_files
WHERE feed = 'billing'
