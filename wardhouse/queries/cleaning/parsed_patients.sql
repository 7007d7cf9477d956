-- Raw patient rows with the age as a number, or null.
SELECT *,
       CASE WHEN regexp_full_match(age, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            THEN TRY_CAST(trim(age) AS DECIMAL(38, 0)) END AS years
FROM raw_patients
