-- uses: clean_billing
SELECT billing_id,
       first_value(billing_id) OVER (
           PARTITION BY patient_id, billing_date, amount ORDER BY load_ts, billing_id
       ) AS original_billing_id,
       patient_id,
       billing_date,
       amount
FROM clean_billing
WHERE patient_id IS NOT NULL AND amount > 0
QUALIFY billing_id <> original_billing_id
