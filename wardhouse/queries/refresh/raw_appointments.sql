-- uses: load_appointment_files
SELECT * FROM load_appointment_files
