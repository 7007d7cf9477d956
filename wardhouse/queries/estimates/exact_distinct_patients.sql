-- uses: specialized_appointments
SELECT specialization, year, month, count(*) AS appointments, count(DISTINCT patient_id) AS patients
FROM specialized_appointments
WHERE patient_id IS NOT NULL
GROUP BY specialization, year, ROLLUP (month)
