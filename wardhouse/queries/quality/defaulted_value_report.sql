-- uses: all_raw_rows, kept_bill_rows
WITH kept AS (
    FROM all_raw_rows
    WHERE cells[if(feed = 'medical', 2, 1)] IS NOT NULL
    QUALIFY record_id IS NULL OR row_number() OVER (
        PARTITION BY feed, record_id
        ORDER BY CASE WHEN feed <> 'patients' THEN date_trunc('minute', load_ts) END, load_ts DESC, cells
    ) = 1
),
fields (feed, column_name, is_checked) AS (
    VALUES ('patients', 'name', false), ('patients', 'age', true), ('patients', 'city', false),
           ('doctors', 'doctor_name', false), ('doctors', 'specialization', false),
           ('appointments', 'appointment_date', true), ('appointments', 'status', false),
           ('appointments', 'visit_type', false), ('billing', 'amount', true),
           ('medical', 'disease', false), ('medical', 'severity', false), ('medical', 'chronic_flag', false)
)
SELECT *,
       CAST((20000 * defaulted_rows + validated_rows) // nullif(2 * validated_rows, 0) * 0.01
            AS DECIMAL(5, 2)) AS defaulted_share
FROM (
    SELECT feed, column_name, count(load_ts) AS validated_rows,
           count(load_ts) FILTER (
               if(is_checked, kept.logged, cells[list_position(column_names, column_name)] IS NULL)
           ) AS defaulted_rows,
           is_checked AS logged
    FROM fields
    LEFT JOIN kept USING (feed)
    GROUP BY feed, column_name, is_checked
    UNION ALL
    SELECT 'billing', 'billing_date', count(*), count(*) - count(event_day), false FROM kept_bill_rows
)
