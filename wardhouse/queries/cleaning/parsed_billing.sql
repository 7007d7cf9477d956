-- Raw bills with the date and the amount parsed, or null.
SELECT * EXCLUDE (number),
       CASE WHEN regexp_full_match(billing_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                 AND billing_date NOT LIKE '0000%'
            THEN TRY_CAST(billing_date AS DATE) END AS event_day,
       CAST(make_timestamp(epoch_us(load_ts)) AS DATE) AS load_day,
       TRY_CAST(number AS DECIMAL(38, 0)) AS units,
       TRY_CAST(number AS DECIMAL(12, 2)) AS with_cents
FROM (
    SELECT *,
           CASE WHEN regexp_full_match(amount, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                THEN trim(amount) END AS number
    FROM raw_billing
)
