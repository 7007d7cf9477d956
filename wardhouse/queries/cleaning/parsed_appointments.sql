-- Raw appointment rows with the date parsed, or null.
SELECT *,
       CASE WHEN regexp_full_match(appointment_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                 AND appointment_date NOT LIKE '0000%'
            THEN TRY_CAST(appointment_date AS DATE) END AS event_day,
       CAST(make_timestamp(epoch_us(load_ts)) AS DATE) AS load_day
FROM raw_appointments
