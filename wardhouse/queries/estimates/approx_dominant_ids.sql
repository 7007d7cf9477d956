SELECT column_name, id_value, count(*) AS approx_rows,
       CAST(sum(count(*)) OVER (PARTITION BY column_name) AS BIGINT) AS total_rows
FROM (SELECT doctor_id, patient_id FROM raw_appointments)
UNPIVOT (id_value FOR column_name IN (doctor_id, patient_id))
GROUP BY column_name, id_value
QUALIFY approx_rows * 200 >= total_rows
