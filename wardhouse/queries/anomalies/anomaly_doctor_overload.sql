-- uses: clean_appointments
SELECT doctor_id,
       appointment_date,
       count(*) AS appointments,
       count(DISTINCT patient_id) AS patients,
       count(*) FILTER (status = 'NO_SHOW') AS no_shows
FROM clean_appointments
GROUP BY ALL
HAVING appointments > 5
