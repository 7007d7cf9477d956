-- uses: named_fact
SELECT doctor_name,
       CAST(sum(appointment_count) AS BIGINT) AS total_appointments,
       CAST(sum(no_show_count) AS BIGINT) AS missed,
       CAST((20000 * missed + total_appointments) // (2 * total_appointments) * 0.01 AS DECIMAL(5, 2)) AS no_show_rate
FROM named_fact
GROUP BY doctor_name
ORDER BY no_show_rate DESC, doctor_name
