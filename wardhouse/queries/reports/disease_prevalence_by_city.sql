-- uses: clean_patients, clean_medical_records
SELECT city,
       disease,
       count(DISTINCT patient_id) AS patients,
       count(DISTINCT patient_id) FILTER (chronic_flag = 'YES') AS chronic_patients,
       count(DISTINCT patient_id) FILTER (severity = 'HIGH') AS severe_patients,
       CAST((20000 * patients + residents) // (2 * residents) * 0.01 AS DECIMAL(5, 2)) AS prevalence
FROM clean_medical_records
JOIN (SELECT patient_id, city, count(*) OVER (PARTITION BY city) AS residents FROM clean_patients)
    USING (patient_id)
GROUP BY city, disease, residents
