-- uses: fact_allocated_revenue, clean_doctors
SELECT specialization,
       date_sk // 10000 AS year,
       date_sk // 100 % 100 AS month,
       CAST(sum(allocated_amount) AS DECIMAL(22, 2)) AS revenue
FROM fact_allocated_revenue
JOIN clean_doctors USING (doctor_id)
GROUP BY ALL
