SELECT *, avg(pct_within_18wk) OVER (ORDER BY period_date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling_3m_pct
FROM (SELECT period_date, CAST(year(period_date) AS INTEGER) AS period_year,
             CAST(month(period_date) AS INTEGER) AS period_month,
             CAST(sum(total_waiting) AS BIGINT) AS total_waiting,
             CAST(sum(within_18_weeks) AS BIGINT) AS within_18_weeks,
             CAST(sum(gt18_weeks) AS BIGINT) AS over_18_weeks,
             CAST(sum(gt52_weeks) AS BIGINT) AS over_52_weeks,
             ww_pct_away(sum(within_18_weeks), sum(total_waiting)) AS pct_within_18wk,
             CAST(92.0 AS DOUBLE) AS target_pct,
             ww_gap_away(sum(within_18_weeks), sum(total_waiting)) AS gap_to_target_pct
      FROM facts GROUP BY period_date)
