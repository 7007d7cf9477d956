-- uses: specialized_appointments
-- Every doctor-to-doctor link that the referral ranking runs on, written out.
WITH visits AS (
    SELECT DISTINCT patient_id, doctor_id, appointment_date,
           dense_rank() OVER (PARTITION BY patient_id ORDER BY appointment_date) AS day_no
    FROM specialized_appointments
    WHERE status = 'COMPLETED'
)
SELECT earlier.doctor_id AS source, later.doctor_id AS target, count(*) AS weight
FROM visits earlier
JOIN visits later ON later.patient_id = earlier.patient_id AND later.day_no = earlier.day_no + 1
WHERE later.appointment_date - earlier.appointment_date <= 30 AND later.doctor_id <> earlier.doctor_id
GROUP BY ALL
