-- uses: clean_appointments, clean_billing
-- The fact's measures per patient, doctor and calendar day, whether or not the two are known.
SELECT patient_id,
       doctor_id,
       CAST(strftime(appointment_date, '%Y%m%d') AS INTEGER) AS date_sk,
       count(*) AS appointment_count,
       count(*) FILTER (status = 'NO_SHOW') AS no_show_count,
       (SELECT TRY_CAST(coalesce(sum(amount), 0) AS DECIMAL(12, 2))
        FROM clean_billing bill
        WHERE bill.patient_id = visit.patient_id AND billing_date = appointment_date) AS billing_amount
FROM clean_appointments visit
WHERE appointment_date BETWEEN DATE '2024-01-01' AND DATE '2026-09-26'
GROUP BY patient_id, doctor_id, appointment_date
