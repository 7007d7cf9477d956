-- uses: clean_medical_records
-- The diagnosis lookup after one run. New rows have no key here, since any fresh key will do.
SELECT diagnosis_sk, disease_name, chronic_flag FROM dim_diagnosis_prior
UNION ALL
SELECT NULL, disease, max(chronic_flag)
FROM clean_medical_records
WHERE disease NOT IN (SELECT disease_name FROM dim_diagnosis_prior)
GROUP BY disease
