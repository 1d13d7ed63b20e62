SELECT e.provider_code, e.specialty_code, e.rtt_part, e.missing_month
FROM (SELECT provider_code, specialty_code, rtt_part,
             CAST(unnest(generate_series(first_m + INTERVAL 1 MONTH, last_m - INTERVAL 1 MONTH, INTERVAL 1 MONTH))
                  AS DATE) AS missing_month
      FROM (SELECT provider_code, specialty_code, rtt_part, min(date_trunc('month', period_date)) AS first_m,
                   max(date_trunc('month', period_date)) AS last_m
            FROM facts GROUP BY ALL)
      WHERE last_m >= first_m + INTERVAL 2 MONTH) e
WHERE NOT EXISTS (SELECT 1 FROM facts f
                  WHERE f.provider_code IS NOT DISTINCT FROM e.provider_code
                    AND f.specialty_code IS NOT DISTINCT FROM e.specialty_code
                    AND f.rtt_part IS NOT DISTINCT FROM e.rtt_part
                    AND date_trunc('month', f.period_date) = e.missing_month)
