-- uses: parsed_appointments, clean_appointments
SELECT a.appointment_id,
       a.patient_id,
       a.doctor_id,
       coalesce(a.event_day, a.load_day) AS appointment_date,
       coalesce(a.status, 'UNKNOWN') AS status,
       coalesce(a.visit_type, 'OUTPATIENT') AS visit_type,
       a.load_ts,
       kept.status AS first_status,
       count(DISTINCT a.load_ts) OVER (PARTITION BY a.appointment_id) AS deliveries
FROM parsed_appointments a
JOIN clean_appointments kept USING (appointment_id)
QUALIFY row_number() OVER (
    PARTITION BY a.appointment_id
    ORDER BY a.load_ts DESC, a.patient_id, a.doctor_id, a.appointment_date, a.status, a.visit_type
) = 1
