SELECT provider_code, period_date, total_waiting, pct_within_18wk,
       lag(total_waiting) OVER w AS prev_month_waiting,
       lag(pct_within_18wk) OVER w AS prev_month_pct,
       total_waiting - lag(total_waiting) OVER w AS waiting_mom_change,
       ww_diff2(pct_within_18wk, lag(pct_within_18wk) OVER w) AS rtt_pct_mom_change,
       lag(pct_within_18wk, 12) OVER w AS same_month_last_year_pct,
       ww_diff2(pct_within_18wk, lag(pct_within_18wk, 12) OVER w) AS rtt_pct_yoy_change
FROM (SELECT provider_code, period_date, CAST(sum(total_waiting) AS BIGINT) AS total_waiting,
             ww_pct_away(sum(within_18_weeks), sum(total_waiting)) AS pct_within_18wk
      FROM facts GROUP BY provider_code, period_date)
WINDOW w AS (PARTITION BY provider_code ORDER BY period_date)
