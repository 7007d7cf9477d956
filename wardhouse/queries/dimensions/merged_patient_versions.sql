-- uses: clean_patients
-- The patient dimension after one run. New rows have no key here, since any fresh key will do.
WITH incoming AS (
    SELECT * REPLACE (TRY_CAST(age AS BIGINT) AS age) FROM clean_patients
),
judged AS (
    SELECT s.*,
           s.is_current AND i.patient_id IS NOT NULL
               AND (s.city IS DISTINCT FROM i.city OR s.age IS DISTINCT FROM i.age) AS closes
    FROM dim_patient_prior s
    LEFT JOIN incoming i ON i.patient_id = s.patient_id
)
SELECT patient_sk, patient_id, name, gender, age, city, start_date,
       CASE WHEN closes THEN DATE '2026-10-16' ELSE end_date END AS end_date,
       is_current AND NOT closes AS is_current
FROM judged
UNION ALL
SELECT NULL, patient_id, name, gender, age, city, DATE '2026-10-16', NULL, true
FROM incoming
WHERE patient_id NOT IN (SELECT patient_id FROM judged WHERE is_current AND NOT closes)
