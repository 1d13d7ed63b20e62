SELECT period_date, rtt_part,
       CAST(sum(total_waiting) AS BIGINT) AS total_waiting,
       CAST(sum(within_18_weeks) AS BIGINT) AS within_18_weeks,
       CAST(sum(gt52_weeks) AS BIGINT) AS over_52_weeks,
       ww_pct_away(sum(within_18_weeks), sum(total_waiting)) AS pct_within_18wk
FROM facts GROUP BY period_date, rtt_part
