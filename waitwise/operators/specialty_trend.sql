SELECT *, avg(pct_within_18wk) OVER (PARTITION BY specialty ORDER BY period_date
                                     ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling_3m_pct
FROM (SELECT specialty_name AS specialty, period_date,
             CAST(sum(total_waiting) AS BIGINT) AS total_waiting,
             CAST(sum(gt18_weeks) AS BIGINT) AS over_18_weeks,
             ww_pct_away(sum(within_18_weeks), sum(total_waiting)) AS pct_within_18wk
      FROM facts GROUP BY specialty_name, period_date)
