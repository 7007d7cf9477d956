-- uses: clean_warehouse, patient_versions, fact_healthcare, anomaly_log
SELECT table_name, validated_rows AS row_count FROM clean_warehouse
UNION ALL SELECT 'ERROR_LOG', count(*) FROM error_log
UNION ALL SELECT 'DIM_PATIENT', count(*) FROM patient_versions
UNION ALL SELECT 'DIM_DOCTOR', count(*) FROM clean_doctors
UNION ALL SELECT 'DIM_DIAGNOSIS', count(DISTINCT disease) FROM clean_medical_records
UNION ALL SELECT 'FACT_HEALTHCARE', count(*) FROM fact_healthcare
UNION ALL SELECT 'ANOMALY_LOG', count(*) FROM anomaly_log
