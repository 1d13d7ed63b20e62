SELECT *, pct_within_18wk >= 92 AS meets_target,
       avg(pct_within_18wk) OVER (PARTITION BY provider_code ORDER BY period_date
                                  ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling_3m_pct
FROM (SELECT provider_code, period_date,
             CAST(sum(total_waiting) AS BIGINT) AS total_waiting,
             CAST(sum(within_18_weeks) AS BIGINT) AS within_18_weeks,
             CAST(sum(gt18_weeks) AS BIGINT) AS over_18_weeks,
             CAST(sum(gt52_weeks) AS BIGINT) AS over_52_weeks,
             ww_pct_away(sum(within_18_weeks), sum(total_waiting)) AS pct_within_18wk
      FROM facts GROUP BY provider_code, period_date)
