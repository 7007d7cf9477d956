-- uses: kpi_noshows
SELECT doctor_name, missed FROM kpi_noshows
