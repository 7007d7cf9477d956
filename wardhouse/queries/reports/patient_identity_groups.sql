WITH RECURSIVE signed AS (
    SELECT DISTINCT patient_id,
           [lower(trim(name, ' ')), lower(trim(gender, ' ')), lower(trim(city, ' '))] AS signature
    FROM raw_patients
    WHERE lower(trim(name, ' ')) NOT IN ('', 'unknown', 'not given', 'newborn')
      AND trim(gender, ' ') <> ''
      AND trim(city, ' ') <> ''
),
reachable (patient_id, other) AS (
    SELECT patient_id, patient_id FROM raw_patients WHERE patient_id IS NOT NULL
    UNION
    SELECT reachable.patient_id, far.patient_id
    FROM reachable
    JOIN signed near ON near.patient_id = reachable.other
    JOIN signed far ON far.signature = near.signature AND far.patient_id IS NOT NULL
)
SELECT patient_id, min(other) AS group_id, count(*) AS group_size
FROM reachable
GROUP BY patient_id
