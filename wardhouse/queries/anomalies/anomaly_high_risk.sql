-- uses: clean_appointments, clean_medical_records
SELECT patient_id,
       count(*) AS appointments,
       min(appointment_date) AS first_date,
       max(appointment_date) AS last_date,
       (SELECT count(DISTINCT disease)
        FROM clean_medical_records m
        WHERE m.patient_id = a.patient_id AND chronic_flag = 'YES') AS chronic_diseases
FROM clean_appointments a
GROUP BY patient_id
HAVING appointments > 10
