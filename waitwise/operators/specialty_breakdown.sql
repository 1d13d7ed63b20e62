SELECT specialty_name AS specialty, period_date,
       CAST(sum(total_waiting) AS BIGINT) AS total_waiting,
       CAST(sum(gt18_weeks) AS BIGINT) AS over_18_weeks,
       ww_pct_away(sum(gt18_weeks), sum(total_waiting)) AS pct_over_18wk,
       ww_pct_away(sum(gt52_weeks), sum(total_waiting)) AS pct_over_52wk,
       CAST(rank() OVER (ORDER BY CAST(sum(gt18_weeks) AS DOUBLE) * 100 / sum(total_waiting) DESC) AS INTEGER)
           AS worst_rank
FROM facts WHERE period_date = (SELECT max(period_date) FROM facts)
GROUP BY specialty_name, period_date
