-- uses: named_fact
SELECT name, if(billing_amount > 5000, 'HIGH', 'LOW') AS risk FROM named_fact
