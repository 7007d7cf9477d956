-- uses: all_raw_rows
WITH frequencies AS (
    SELECT feed, column_name, value, count(*) AS n
    FROM (SELECT feed, unnest(column_names) AS column_name, unnest(cells) AS value FROM all_raw_rows)
    GROUP BY ALL
),
business_columns AS (
    SELECT table_name[5:] AS feed, column_name
    FROM information_schema.columns
    WHERE table_name IN ('raw_patients', 'raw_doctors', 'raw_appointments', 'raw_billing', 'raw_medical')
      AND column_name NOT IN ('load_ts', 'source_file')
)
SELECT feed,
       column_name,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count,
       coalesce(max(n) FILTER (value IS NULL), 0) AS null_count,
       count(value) AS distinct_count,
       CAST(coalesce(sum(n) FILTER (value LIKE ' %' OR value LIKE '% '), 0) AS BIGINT) AS padded_count,
       CAST(max(length(value)) AS INTEGER) AS max_length,
       first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM business_columns
LEFT JOIN frequencies USING (feed, column_name)
GROUP BY feed, column_name
