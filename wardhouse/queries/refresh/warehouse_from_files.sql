-- uses: raw_patients, raw_doctors, raw_appointments, raw_billing, raw_medical, kpi_patient_360
-- The raw tables loaded from the landed files hide the extract's own.
SELECT * FROM kpi_patient_360
