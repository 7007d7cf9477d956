-- uses: parsed_appointments, parsed_billing
WITH lags AS (
    SELECT feed, CAST(date_trunc('month', event_day) AS DATE) AS event_month, load_day,
           CAST(load_day - event_day AS INTEGER) AS lag
    FROM (
        SELECT 'appointments' AS feed, event_day, load_day FROM parsed_appointments
        UNION ALL
        SELECT 'billing', event_day, load_day FROM parsed_billing
    )
    WHERE event_day IS NOT NULL
)
SELECT feed,
       event_month,
       count(*) AS row_count,
       count(*) FILTER (lag < 0) AS early_rows,
       count(*) FILTER (date_trunc('month', load_day) > event_month) AS after_month_rows,
       list(lag ORDER BY lag)[(count(*) * 50 + 99) // 100] AS median_lag,
       list(lag ORDER BY lag)[(count(*) * 95 + 99) // 100] AS p95_lag,
       max(lag) AS max_lag
FROM lags
GROUP BY feed, event_month
