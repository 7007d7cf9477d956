-- uses: clean_appointments, clean_doctors
SELECT clean_appointments.*,
       doctor_name,
       specialization,
       CAST(year(appointment_date) AS INTEGER) AS year,
       CAST(month(appointment_date) AS INTEGER) AS month
FROM clean_appointments
JOIN clean_doctors USING (doctor_id)
