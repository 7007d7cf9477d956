-- uses: parsed_patients, parsed_appointments, parsed_billing
SELECT table_name, column_name, value,
       count(*) AS row_count, min(load_ts) AS first_seen, max(load_ts) AS last_seen
FROM (
    SELECT 'PATIENTS', 'patient_id', patient_id, load_ts FROM parsed_patients WHERE patient_id IS NULL
    UNION ALL
    SELECT 'PATIENTS', 'age', age, load_ts FROM parsed_patients WHERE years IS NULL
    UNION ALL
    SELECT 'APPOINTMENTS', 'appointment_date', appointment_date, load_ts
    FROM parsed_appointments WHERE event_day IS NULL
    UNION ALL
    SELECT 'BILLING', 'amount', amount, load_ts FROM parsed_billing WHERE units IS NULL
) AS faults (table_name, column_name, value, load_ts)
GROUP BY ALL
