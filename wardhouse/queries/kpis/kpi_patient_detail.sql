-- uses: named_fact
SELECT name, appointment_count, billing_amount FROM named_fact
