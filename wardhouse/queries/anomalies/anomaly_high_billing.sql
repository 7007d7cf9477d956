-- uses: clean_billing, clean_patients
SELECT billing_id, patient_id, name, billing_date, amount
FROM clean_billing
LEFT JOIN clean_patients USING (patient_id)
WHERE amount > 10000
