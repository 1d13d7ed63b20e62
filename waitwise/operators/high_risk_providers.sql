SELECT provider_code AS trust_code, provider_name AS trust_name, waiting AS total_waiting, share AS pct_within_18wk,
       ww_diff2(92.0, share) AS gap_to_target_pct, over_52 AS over_52_weeks, composite_risk_score, risk_band,
       ['SMALL (<20k)', 'MEDIUM (20-50k)', 'LARGE (50k+)'][1 + (waiting >= 20000)::INT + (waiting >= 50000)::INT] AS trust_size_band
FROM provider_month JOIN (SELECT provider_code, composite_risk_score, risk_band FROM provider_scores WHERE risk_band = 'HIGH')
     USING (provider_code)
