-- uses: clean_appointments
SELECT doctor_id, appointment_date, load_ts AS raised_at, count(*) OVER arrivals AS appointments_at_alert
FROM clean_appointments
WINDOW arrivals AS (PARTITION BY doctor_id, appointment_date ORDER BY load_ts)
QUALIFY row_number() OVER arrivals = 6
