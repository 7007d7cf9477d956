-- uses: clean_doctors
-- The doctor dimension after one run. New rows have no key here, since any fresh key will do.
WITH judged AS (
    SELECT s.*, s.is_current AND coalesce(s.specialization <> i.specialization, false) AS closes
    FROM dim_doctor_prior s
    LEFT JOIN clean_doctors i USING (doctor_id)
)
SELECT doctor_sk, doctor_id, doctor_name, specialization, start_date,
       CASE WHEN closes THEN DATE '2026-10-16' ELSE end_date END AS end_date,
       is_current AND NOT closes AS is_current
FROM judged
UNION ALL
SELECT NULL, doctor_id, doctor_name, specialization, DATE '2026-10-16', NULL, true
FROM clean_doctors
WHERE doctor_id NOT IN (SELECT doctor_id FROM judged WHERE is_current AND NOT closes)
