WITH neighbours AS (
    SELECT *,
           lead(start_date) OVER (
               PARTITION BY dimension, business_id ORDER BY start_date, end_date NULLS LAST, sk
           ) AS next_start
    FROM (
        SELECT 'PATIENT', patient_id, patient_sk, start_date, end_date, is_current FROM dim_patient_prior
        UNION ALL
        SELECT 'DOCTOR', doctor_id, doctor_sk, start_date, end_date, is_current FROM dim_doctor_prior
    ) AS versions (dimension, business_id, sk, start_date, end_date, is_current)
)
SELECT dimension,
       business_id,
       count(*) AS versions,
       count(*) FILTER (is_current) AS current_rows,
       count(next_start) FILTER (end_date IS NULL OR end_date > next_start) AS overlap_count,
       count(*) FILTER (end_date < next_start) AS gap_count
FROM neighbours
GROUP BY ALL
HAVING current_rows <> 1 OR overlap_count > 0 OR gap_count > 0
