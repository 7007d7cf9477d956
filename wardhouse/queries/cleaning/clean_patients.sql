-- uses: patient_batch_winners
SELECT patient_id,
       name,
       first_value(gender) OVER (PARTITION BY patient_id ORDER BY load_ts) AS gender,
       age,
       city,
       load_ts
FROM patient_batch_winners
QUALIFY load_ts = max(load_ts) OVER (PARTITION BY patient_id)
