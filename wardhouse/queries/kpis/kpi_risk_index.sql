-- uses: kpi_patient_360
SELECT patient_id,
       name,
       CASE WHEN total_visits > 8 OR total_revenue > 10000 THEN 'HIGH'
            WHEN total_visits >= 4 THEN 'MEDIUM'
            ELSE 'LOW' END AS risk_level
FROM kpi_patient_360
