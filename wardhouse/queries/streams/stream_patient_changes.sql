-- uses: patient_batch_winners
SELECT patient_id,
       load_ts,
       if(row_number() OVER history = 1, 'INSERT', 'UPDATE') AS change_type,
       lag(name) OVER history AS old_name,
       lag(age) OVER history AS old_age,
       lag(city) OVER history AS old_city,
       name AS new_name,
       age AS new_age,
       city AS new_city
FROM patient_batch_winners
WINDOW history AS (PARTITION BY patient_id ORDER BY load_ts)
QUALIFY (old_name, old_age, old_city) IS DISTINCT FROM (name, age, city)
