-- uses: clean_appointments, clean_billing
SELECT appointment_id, patient_id, doctor_id, appointment_date,
       (SELECT min(billing_date)
        FROM clean_billing b
        WHERE b.patient_id = a.patient_id AND amount > 0 AND billing_date > appointment_date + 14) AS next_bill_date
FROM clean_appointments a
WHERE status = 'COMPLETED'
  AND patient_id IS NOT NULL
  AND NOT EXISTS (
      FROM clean_billing b
      WHERE b.patient_id = a.patient_id AND amount > 0
        AND billing_date BETWEEN appointment_date AND appointment_date + 14
  )
