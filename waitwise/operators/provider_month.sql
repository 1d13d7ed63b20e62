-- Each provider name's sums in the newest month, and the share derived from them once.
provider_month AS (
    SELECT *, ww_pct_away(within_18, waiting) AS share
    FROM (SELECT provider_code, provider_name, period_date, CAST(sum(total_waiting) AS BIGINT) AS waiting,
                 CAST(sum(within_18_weeks) AS BIGINT) AS within_18, CAST(sum(gt52_weeks) AS BIGINT) AS over_52
          FROM facts GROUP BY ALL)
    QUALIFY dense_rank() OVER (ORDER BY period_date DESC) = 1
)
