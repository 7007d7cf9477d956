-- uses: clean_patients, clean_doctors, clean_appointments, clean_billing, clean_medical_records
SELECT table_name, column_name, missing_id, count(*) AS row_count, min(load_ts) AS first_load_ts
FROM (
    SELECT 'APPOINTMENTS', 'patient_id', patient_id, load_ts
    FROM clean_appointments ANTI JOIN clean_patients USING (patient_id)
    UNION ALL
    SELECT 'APPOINTMENTS', 'doctor_id', doctor_id, load_ts
    FROM clean_appointments ANTI JOIN clean_doctors USING (doctor_id)
    UNION ALL
    SELECT 'BILLING', 'patient_id', patient_id, load_ts
    FROM clean_billing ANTI JOIN clean_patients USING (patient_id)
    UNION ALL
    SELECT 'MEDICAL_RECORDS', 'patient_id', patient_id, load_ts
    FROM clean_medical_records ANTI JOIN clean_patients USING (patient_id)
) AS unmatched (table_name, column_name, missing_id, load_ts)
WHERE missing_id IS NOT NULL
GROUP BY ALL
