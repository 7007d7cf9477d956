-- uses: daily_visits, clean_medical_records, merged_patient_versions, merged_doctor_versions, merged_diagnoses
-- The fact after loading the stored star. Keys that the load hands out are null here.
WITH diagnosed AS (
    SELECT patient_id, merged_diagnoses.*
    FROM (SELECT patient_id, disease FROM clean_medical_records GROUP BY ALL)
    JOIN merged_diagnoses ON disease = disease_name
)
SELECT patient_sk, doctor_sk, date_sk, diagnosis_sk,
       patient_id, city, doctor_id, specialization, disease_name, chronic_flag,
       appointment_count, no_show_count, billing_amount
FROM daily_visits
JOIN (FROM merged_patient_versions WHERE is_current) USING (patient_id)
JOIN (FROM merged_doctor_versions WHERE is_current) USING (doctor_id)
LEFT JOIN diagnosed USING (patient_id)
