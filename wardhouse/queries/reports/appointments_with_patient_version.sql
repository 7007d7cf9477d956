-- uses: clean_appointments, patient_versions
SELECT appointment_id, a.patient_id, appointment_date,
       past.version_no, past.city AS city_then, past.age AS age_then, present.city AS city_now
FROM clean_appointments a
LEFT JOIN patient_versions past
    ON past.patient_id = a.patient_id
   AND past.start_date <= appointment_date
   AND coalesce(past.end_date, DATE 'infinity') > appointment_date
LEFT JOIN (FROM patient_versions WHERE is_current) present ON present.patient_id = a.patient_id
