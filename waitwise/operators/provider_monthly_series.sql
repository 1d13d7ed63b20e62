SELECT provider_code, specialty_code, period_date AS ds, CAST(sum(total_waiting) AS DOUBLE) AS y
FROM facts GROUP BY provider_code, specialty_code, period_date
