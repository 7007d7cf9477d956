-- uses: parsed_billing
SELECT *
FROM parsed_billing
WHERE billing_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY billing_id
    ORDER BY date_trunc('minute', load_ts), load_ts DESC, patient_id, billing_date, amount
) = 1
