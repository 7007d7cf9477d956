-- uses: clean_appointments
SELECT * FROM clean_appointments
