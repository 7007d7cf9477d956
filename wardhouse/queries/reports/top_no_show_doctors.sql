-- uses: specialized_appointments
WITH doctor_years AS (
    SELECT specialization, year, doctor_id, doctor_name,
           count(*) AS appointments,
           count(*) FILTER (status = 'NO_SHOW') AS no_shows
    FROM specialized_appointments
    GROUP BY ALL
    HAVING appointments >= 20
)
SELECT specialization,
       year,
       CAST(row_number() OVER (
           PARTITION BY specialization, year ORDER BY no_shows / appointments DESC, appointments DESC, doctor_id
       ) AS INTEGER) AS place,
       doctor_id, doctor_name, appointments, no_shows,
       CAST((20000 * no_shows + appointments) // (2 * appointments) * 0.01 AS DECIMAL(5, 2)) AS no_show_rate
FROM doctor_years
QUALIFY place <= 5
