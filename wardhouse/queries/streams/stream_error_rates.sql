-- uses: all_raw_rows
SELECT upper(feed) AS table_name,
       CAST(make_timestamp(epoch_us(load_ts)) AS DATE) AS load_date,
       count(*) AS row_count,
       count(*) FILTER (logged) AS error_rows,
       count(*) FILTER (record_id IS NULL) AS missing_id_rows,
       CAST((20000 * error_rows + row_count) // (2 * row_count) * 0.01 AS DECIMAL(5, 2)) AS error_rate
FROM all_raw_rows
WHERE feed IN ('patients', 'appointments', 'billing')
GROUP BY table_name, load_date
