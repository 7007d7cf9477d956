-- uses: patient_batch_winners
WITH sides AS (
    SELECT *, epoch(load_ts) < epoch(TIMESTAMP '2026-01-01') AS was_stored FROM patient_batch_winners
)
SELECT patient_id,
       name,
       CASE WHEN first_value(was_stored) OVER history THEN first_value(gender) OVER history ELSE gender END AS gender,
       age,
       city,
       load_ts,
       CASE WHEN was_stored THEN 'KEPT'
            WHEN first_value(was_stored) OVER history THEN 'UPDATED'
            ELSE 'INSERTED' END AS action
FROM sides
WINDOW history AS (PARTITION BY patient_id ORDER BY load_ts)
QUALIFY lead(load_ts) OVER history IS NULL
