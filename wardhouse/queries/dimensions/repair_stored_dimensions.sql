WITH versions AS (
    SELECT *, row_number() OVER (ORDER BY start_date, end_date NULLS LAST, old_sk) AS place
    FROM (
        SELECT 'PATIENT' AS dimension, patient_sk AS old_sk, patient_id AS business_id,
               [name, gender, age::VARCHAR, city] AS attributes, start_date, end_date, is_current
        FROM dim_patient_prior
        UNION ALL
        SELECT 'DOCTOR', doctor_sk, doctor_id, [doctor_name, specialization],
               start_date, end_date, is_current
        FROM dim_doctor_prior
    )
),
mapped AS (
    SELECT *, arg_max(old_sk, place) OVER (PARTITION BY dimension, business_id, attributes, start_date) AS kept_sk
    FROM versions
),
survivors AS (
    SELECT dimension, kept_sk,
           lead(start_date) OVER (PARTITION BY dimension, business_id ORDER BY place) AS ends
    FROM mapped WHERE old_sk = kept_sk
),
diagnoses AS (
    SELECT *, first_value(diagnosis_sk) OVER (
        PARTITION BY disease_name ORDER BY chronic_flag DESC, diagnosis_sk DESC) AS kept_sk
    FROM dim_diagnosis_prior
)
SELECT dimension, old_sk, business_id, kept_sk, start_date, ends AS end_date, ends IS NULL AS is_current,
       CASE WHEN old_sk <> kept_sk THEN 'MERGED'
            WHEN m.end_date IS DISTINCT FROM ends OR m.is_current <> (ends IS NULL) THEN 'REDATED'
            ELSE 'KEPT' END AS action
FROM mapped m JOIN survivors USING (dimension, kept_sk)
UNION ALL
SELECT 'DIAGNOSIS', diagnosis_sk, disease_name, kept_sk, NULL, NULL, NULL,
       CASE WHEN diagnosis_sk = kept_sk THEN 'KEPT' ELSE 'MERGED' END
FROM diagnoses
