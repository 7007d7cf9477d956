-- uses: named_fact
SELECT patient_id,
       name,
       CAST(sum(appointment_count) AS BIGINT) AS total_visits,
       CAST(sum(billing_amount) AS DECIMAL(22, 2)) AS total_revenue,
       CAST(sum(no_show_count) AS BIGINT) AS total_no_shows,
       CAST((20000 * total_no_shows + total_visits) // (2 * total_visits) * 0.01 AS DECIMAL(5, 2)) AS no_show_rate
FROM named_fact
GROUP BY patient_id, name
