-- uses: clean_patients, clean_doctors, clean_appointments
SELECT *
FROM (
    SELECT appointment_id, patient_id, doctor_id, appointment_date,
           CASE WHEN patient_id IS NULL THEN 'NULL_PATIENT'
                WHEN patient_id NOT IN (SELECT patient_id FROM clean_patients) THEN 'UNKNOWN_PATIENT'
                WHEN doctor_id IS NULL THEN 'NULL_DOCTOR'
                WHEN doctor_id NOT IN (SELECT doctor_id FROM clean_doctors) THEN 'UNKNOWN_DOCTOR'
                WHEN appointment_date NOT BETWEEN DATE '2024-01-01' AND DATE '2026-09-26' THEN 'OUTSIDE_CALENDAR'
           END AS reason
    FROM clean_appointments
)
WHERE reason IS NOT NULL
