-- uses: clean_appointments
SELECT patient_id,
       appointment_date,
       count(*) AS appointments,
       count(DISTINCT doctor_id) AS doctors,
       count(doctor_id) > count(DISTINCT doctor_id) AS same_doctor_twice,
       min(appointment_id) AS first_appointment_id
FROM clean_appointments
WHERE patient_id IS NOT NULL
GROUP BY ALL
HAVING appointments > 1
