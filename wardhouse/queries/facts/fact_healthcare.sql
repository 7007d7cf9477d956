-- uses: fact_without_diagnosis, clean_medical_records
SELECT DISTINCT patient_id, doctor_id, date_sk, disease AS disease_name,
       appointment_count, no_show_count, billing_amount
FROM fact_without_diagnosis
LEFT JOIN clean_medical_records USING (patient_id)
