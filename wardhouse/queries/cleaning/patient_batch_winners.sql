-- uses: parsed_patients
SELECT patient_id,
       coalesce(p.name, 'UNKNOWN') AS name,
       gender,
       coalesce(years, 0) AS age,
       coalesce(p.city, 'UNKNOWN') AS city,
       load_ts
FROM parsed_patients p
WHERE patient_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY patient_id, date_trunc('minute', load_ts)
    ORDER BY load_ts DESC, p.name, gender, p.age, p.city
) = 1
