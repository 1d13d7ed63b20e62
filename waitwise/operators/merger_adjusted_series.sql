SELECT coalesce(successor_org_code, provider_code) AS provider_code, specialty_code, rtt_part, period_date,
       CAST(sum(total_waiting) AS BIGINT) AS total_waiting, CAST(sum(gt18_weeks) AS BIGINT) AS gt18_weeks,
       CAST(sum(gt52_weeks) AS BIGINT) AS gt52_weeks, CAST(sum(within_18_weeks) AS BIGINT) AS within_18_weeks,
       ww_pct_even(sum(within_18_weeks), sum(total_waiting)) AS pct_within_18wk,
       count(DISTINCT provider_code) AS n_source_codes
FROM facts GROUP BY ALL
