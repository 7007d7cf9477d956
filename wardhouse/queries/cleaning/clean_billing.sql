-- uses: kept_bill_rows
SELECT billing_id,
       patient_id,
       coalesce(event_day, load_day) AS billing_date,
       CAST(coalesce(units, 0) AS DOUBLE) AS amount,
       load_ts
FROM kept_bill_rows
