SELECT doctor_id,
       coalesce(d.doctor_name, 'UNKNOWN') AS doctor_name,
       coalesce(d.specialization, 'GENERAL') AS specialization,
       load_ts
FROM raw_doctors d
WHERE doctor_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY doctor_id
    ORDER BY date_trunc('minute', load_ts), load_ts DESC, d.doctor_name, d.specialization
) = 1
