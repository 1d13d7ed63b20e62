SELECT provider_code, specialty_code, period_date AS ds, true AS is_history, 0 AS horizon_step
FROM facts GROUP BY provider_code, specialty_code, period_date
UNION ALL
SELECT provider_code, specialty_code, CAST(last_ds + to_months(CAST(h AS INTEGER)) AS DATE) AS ds, false, CAST(h AS INTEGER)
FROM (SELECT provider_code, specialty_code, date_trunc('month', max(period_date)) AS last_ds
      FROM facts GROUP BY provider_code, specialty_code), range(1, 7) t(h)
