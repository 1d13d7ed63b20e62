SELECT provider_code, period_date, monthly_pct, CAST(rate_num AS DOUBLE) / rate_den AS improvement_rate
FROM improvement
