-- uses: parsed_appointments
SELECT appointment_id,
       patient_id,
       doctor_id,
       coalesce(event_day, load_day) AS appointment_date,
       coalesce(a.status, 'UNKNOWN') AS status,
       coalesce(a.visit_type, 'OUTPATIENT') AS visit_type,
       load_ts
FROM parsed_appointments a
WHERE appointment_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY appointment_id
    ORDER BY date_trunc('minute', load_ts), load_ts DESC,
             patient_id, doctor_id, a.appointment_date, a.status, a.visit_type
) = 1
