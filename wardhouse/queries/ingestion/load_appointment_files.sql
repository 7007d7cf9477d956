-- uses: ingest_feed_files
SELECT field_1 AS appointment_id,
       field_2 AS patient_id,
       field_3 AS doctor_id,
       field_4 AS appointment_date,
       field_5 AS status,
       field_6 AS visit_type,
       load_ts,
       source_file
FROM ingest_feed_files
WHERE feed = 'appointments'
