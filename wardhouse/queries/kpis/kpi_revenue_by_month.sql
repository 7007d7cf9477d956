-- uses: kpi_revenue
SELECT month, CAST(sum(total_revenue) AS DECIMAL(22, 2)) AS rev FROM kpi_revenue GROUP BY month
