-- uses: fact_healthcare, clean_patients, clean_doctors
SELECT fact_healthcare.*, name, doctor_name, date_sk // 10000 AS year, date_sk // 100 % 100 AS month
FROM fact_healthcare
JOIN clean_patients USING (patient_id)
JOIN clean_doctors USING (doctor_id)
