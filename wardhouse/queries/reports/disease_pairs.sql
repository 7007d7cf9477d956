-- uses: clean_medical_records
WITH cases AS (
    SELECT patient_id, disease, count(*) OVER (PARTITION BY disease) AS carriers
    FROM clean_medical_records
    WHERE disease <> 'UNKNOWN'
    GROUP BY patient_id, disease
)
SELECT a.disease AS disease_a,
       b.disease AS disease_b,
       count(*) AS patients_both,
       a.carriers AS patients_a,
       b.carriers AS patients_b,
       count(*) * (SELECT count(DISTINCT patient_id) FROM cases) / (a.carriers * b.carriers) AS lift
FROM cases a
JOIN cases b ON a.patient_id = b.patient_id AND a.disease < b.disease
GROUP BY a.disease, b.disease, a.carriers, b.carriers
HAVING patients_both > 1
