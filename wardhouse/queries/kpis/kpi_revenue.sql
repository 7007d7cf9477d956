-- uses: named_fact
SELECT year, month, CAST(sum(billing_amount) AS DECIMAL(22, 2)) AS total_revenue
FROM named_fact
GROUP BY ALL
ORDER BY ALL
