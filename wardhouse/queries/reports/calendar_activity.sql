-- uses: fact_without_diagnosis
WITH days AS (
    SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_sk,
           CAST(d AS DATE) AS full_date,
           CAST(day(d) AS INTEGER) AS day,
           CAST(month(d) AS INTEGER) AS month,
           CAST(year(d) AS INTEGER) AS year,
           strftime(d, '%a') AS weekday
    FROM generate_series(DATE '2024-01-01', DATE '2026-09-26', INTERVAL 1 DAY) AS series (d)
)
SELECT days.*,
       CAST(coalesce(sum(appointment_count), 0) AS BIGINT) AS appointments,
       CAST(coalesce(sum(no_show_count), 0) AS BIGINT) AS no_shows,
       count(DISTINCT doctor_id) AS doctors
FROM days
LEFT JOIN fact_without_diagnosis USING (date_sk)
GROUP BY ALL
