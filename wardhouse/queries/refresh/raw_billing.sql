-- uses: load_billing_files
SELECT * FROM load_billing_files
