-- uses: clean_billing, fact_healthcare, kpi_revenue
WITH months AS (
    SELECT CAST(year(billing_date) AS INTEGER) AS year,
           CAST(month(billing_date) AS INTEGER) AS month,
           count(*) AS bills,
           sum(amount) AS billed,
           coalesce(sum(amount) FILTER (date_sk IS NOT NULL), 0) AS matched,
           coalesce(sum(amount) FILTER (date_sk IS NULL), 0) AS unmatched
    FROM clean_billing b
    LEFT JOIN (SELECT DISTINCT patient_id, date_sk FROM fact_healthcare) f
        ON f.patient_id = b.patient_id AND f.date_sk = CAST(strftime(billing_date, '%Y%m%d') AS INTEGER)
    GROUP BY ALL
)
SELECT months.*, CAST(coalesce(total_revenue, 0) AS DOUBLE) AS reported, reported - matched AS overstated
FROM months
LEFT JOIN kpi_revenue USING (year, month)
