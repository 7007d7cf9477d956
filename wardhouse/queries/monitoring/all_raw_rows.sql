-- uses: parsed_patients, parsed_appointments, parsed_billing
-- The five raw tables in one shape: the id, the business values in column order, and whether the row is logged.
SELECT 'patients' AS feed, patient_id AS record_id, load_ts, source_file,
       ['patient_id', 'name', 'gender', 'age', 'city'] AS column_names,
       [patient_id, name, gender, age, city] AS cells,
       patient_id IS NULL OR years IS NULL AS logged
FROM parsed_patients
UNION ALL
SELECT 'doctors', doctor_id, load_ts, source_file,
       ['doctor_id', 'doctor_name', 'specialization'],
       [doctor_id, doctor_name, specialization],
       false
FROM raw_doctors
UNION ALL
SELECT 'appointments', appointment_id, load_ts, source_file,
       ['appointment_id', 'patient_id', 'doctor_id', 'appointment_date', 'status', 'visit_type'],
       [appointment_id, patient_id, doctor_id, appointment_date, status, visit_type],
       event_day IS NULL
FROM parsed_appointments
UNION ALL
SELECT 'billing', billing_id, load_ts, source_file,
       ['billing_id', 'patient_id', 'billing_date', 'amount'],
       [billing_id, patient_id, billing_date, amount],
       units IS NULL
FROM parsed_billing
UNION ALL
SELECT 'medical', record_id, load_ts, source_file,
       ['record_id', 'patient_id', 'disease', 'severity', 'chronic_flag'],
       [record_id, patient_id, disease, severity, chronic_flag],
       false
FROM raw_medical
