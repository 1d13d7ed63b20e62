SELECT period_date, provider_parent_code, count(DISTINCT provider_code) AS n_providers,
       CAST(sum(total_waiting) AS BIGINT) AS total_waiting,
       CAST(sum(within_18_weeks) AS BIGINT) AS within_18_weeks,
       CAST(sum(gt18_weeks) AS BIGINT) AS over_18_weeks,
       CAST(sum(gt52_weeks) AS BIGINT) AS over_52_weeks,
       ww_pct_away(sum(within_18_weeks), sum(total_waiting)) AS pct_within_18wk
FROM facts
WHERE period_date IN (SELECT period_date FROM facts WHERE provider_parent_code IS NOT NULL)
GROUP BY period_date, provider_parent_code
