-- uses: parsed_billing, kept_bill_rows
SELECT b.billing_id,
       b.patient_id,
       coalesce(b.event_day, b.load_day) AS billing_date,
       coalesce(b.with_cents, 0) AS amount,
       b.load_ts,
       coalesce(kept.with_cents, 0) AS first_amount,
       coalesce(b.with_cents, 0) - coalesce(kept.with_cents, 0) AS adjustment
FROM parsed_billing b
JOIN kept_bill_rows kept USING (billing_id)
QUALIFY row_number() OVER (
    PARTITION BY b.billing_id ORDER BY b.load_ts DESC, b.patient_id, b.billing_date, b.amount
) = 1
