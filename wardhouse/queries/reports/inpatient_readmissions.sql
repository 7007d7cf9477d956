-- uses: clean_appointments
SELECT patient_id,
       admission_date,
       CAST(row_number() OVER stays AS INTEGER) AS admission_no,
       CAST(lead(admission_date) OVER stays - admission_date AS INTEGER) AS days_to_next,
       coalesce(lead(admission_date) OVER stays <= admission_date + 30, false) AS readmitted
FROM (
    SELECT DISTINCT patient_id, appointment_date AS admission_date
    FROM clean_appointments
    WHERE patient_id IS NOT NULL AND visit_type = 'INPATIENT' AND status = 'COMPLETED'
)
WINDOW stays AS (PARTITION BY patient_id ORDER BY admission_date)
