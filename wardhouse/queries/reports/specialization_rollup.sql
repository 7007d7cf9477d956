-- uses: specialized_appointments
SELECT CAST(3 - grouping(specialization) - grouping(year) - grouping(month) AS INTEGER) AS depth,
       specialization,
       year,
       month,
       count(*) AS appointments,
       count(DISTINCT patient_id) AS patients,
       count(*) FILTER (status = 'NO_SHOW') AS no_shows,
       CAST((20000 * no_shows + appointments) // (2 * appointments) * 0.01 AS DECIMAL(5, 2)) AS no_show_rate
FROM specialized_appointments
GROUP BY ROLLUP (specialization, year, month)
HAVING appointments > 0
