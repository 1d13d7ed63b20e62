SELECT provider_code AS trust_code, provider_name AS trust_name, m.period_date, waiting AS total_waiting,
       within_18 AS within_18_weeks, over_52 AS over_52_weeks, share AS pct_within_18wk,
       ['BELOW TARGET', 'CLOSE TO TARGET', 'MEETS TARGET'][1 + coalesce(share >= 75, false)::INT + coalesce(share >= 92, false)::INT]
           AS performance_status,
       composite_risk_score, risk_band
FROM provider_month m LEFT JOIN provider_scores USING (provider_code)
