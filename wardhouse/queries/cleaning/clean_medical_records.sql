SELECT record_id,
       patient_id,
       coalesce(m.disease, 'UNKNOWN') AS disease,
       coalesce(m.severity, 'LOW') AS severity,
       coalesce(m.chronic_flag, 'NO') AS chronic_flag,
       load_ts
FROM raw_medical m
WHERE patient_id IS NOT NULL
QUALIFY record_id IS NULL OR row_number() OVER (
    PARTITION BY record_id
    ORDER BY date_trunc('minute', load_ts), load_ts DESC,
             patient_id, m.disease, m.severity, m.chronic_flag
) = 1
