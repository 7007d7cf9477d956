-- uses: clean_billing
SELECT CAST(year(billing_date) AS INTEGER) AS year,
       CAST(month(billing_date) AS INTEGER) AS month,
       count(*) AS bills,
       sum(amount) AS billed,
       count(*) FILTER (amount > 10000) AS high_bills,
       max(load_ts) AS last_load_ts
FROM clean_billing
GROUP BY ALL
