-- uses: clean_patients, clean_appointments, clean_billing, clean_medical_records
SELECT p.patient_id,
       (SELECT count(*) FROM clean_appointments WHERE patient_id = p.patient_id) AS visits,
       (SELECT count(*) FROM clean_appointments WHERE patient_id = p.patient_id AND status = 'NO_SHOW') AS no_shows,
       (SELECT coalesce(sum(amount), 0) FROM clean_billing WHERE patient_id = p.patient_id AND amount > 0) AS billed,
       (SELECT count(DISTINCT disease) FROM clean_medical_records WHERE patient_id = p.patient_id) AS diseases
FROM clean_patients p
