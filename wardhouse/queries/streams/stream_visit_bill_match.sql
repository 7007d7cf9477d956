-- uses: clean_appointments, clean_billing
SELECT patient_id, visit_date, appointments, bills, billed, greatest(a.since, b.since) AS matched_at
FROM (
    SELECT patient_id, appointment_date AS visit_date, count(*) AS appointments, min(load_ts) AS since
    FROM clean_appointments
    GROUP BY ALL
) a
JOIN (
    SELECT patient_id, billing_date AS visit_date, count(*) AS bills, sum(amount) AS billed, min(load_ts) AS since
    FROM clean_billing
    GROUP BY ALL
) b USING (patient_id, visit_date)
