-- uses: clean_patients, clean_doctors, clean_appointments, clean_billing, clean_medical_records, error_log
SELECT table_name,
       raw_rows,
       raw_rows - accepted_rows AS dropped_rows,
       validated_rows,
       accepted_rows - validated_rows AS superseded_rows,
       (SELECT count(*) FROM error_log e WHERE e.table_name = feeds.table_name) AS error_rows
FROM (
    SELECT 'PATIENTS', count(*), count(patient_id), (SELECT count(*) FROM clean_patients)
    FROM raw_patients
    UNION ALL
    SELECT 'DOCTORS', count(*), count(doctor_id), (SELECT count(*) FROM clean_doctors)
    FROM raw_doctors
    UNION ALL
    SELECT 'APPOINTMENTS', count(*), count(appointment_id), (SELECT count(*) FROM clean_appointments)
    FROM raw_appointments
    UNION ALL
    SELECT 'BILLING', count(*), count(billing_id), (SELECT count(*) FROM clean_billing)
    FROM raw_billing
    UNION ALL
    SELECT 'MEDICAL_RECORDS', count(*), count(patient_id), (SELECT count(*) FROM clean_medical_records)
    FROM raw_medical
) AS feeds (table_name, raw_rows, accepted_rows, validated_rows)
