-- uses: patient_batch_winners
-- The full patient history, without surrogate keys.
WITH observed AS (
    SELECT * REPLACE (TRY_CAST(age AS BIGINT) AS age) FROM patient_batch_winners
),
openers AS (
    SELECT patient_id, name, first_value(gender) OVER history AS gender, age, city, load_ts,
           CAST(make_timestamp(epoch_us(load_ts)) AS DATE) AS start_date
    FROM observed
    WINDOW history AS (PARTITION BY patient_id ORDER BY load_ts)
    QUALIFY city IS DISTINCT FROM lag(city) OVER history OR age IS DISTINCT FROM lag(age) OVER history
)
SELECT patient_id,
       CAST(row_number() OVER versions AS INTEGER) AS version_no,
       name, gender, age, city, start_date,
       lead(start_date) OVER versions AS end_date,
       lead(start_date) OVER versions IS NULL AS is_current
FROM openers
WINDOW versions AS (PARTITION BY patient_id ORDER BY load_ts)
