-- Risk scores on whole-provider monthly totals (fact rows or merger-adjusted rows as score_input).
rollup_monthly AS (
    SELECT provider_code, period_date, sum(total_waiting) AS total_waiting, sum(gt52_weeks) AS gt52_weeks,
           sum(within_18_weeks) AS within_18_weeks
    FROM score_input GROUP BY provider_code, period_date
),
rollup_snapshot AS (
    SELECT provider_code, period_date, CAST(total_waiting AS BIGINT) AS total_waiting,
           CAST(gt52_weeks AS BIGINT) AS gt52_weeks,
           ww_pct_even(within_18_weeks, total_waiting) AS pct_within_18wk, backlog_mom_pct
    FROM (SELECT *, CASE WHEN lag(total_waiting) OVER w <> 0
                         THEN (total_waiting / lag(total_waiting) OVER w - 1) * 100 END AS backlog_mom_pct,
                 row_number() OVER (PARTITION BY provider_code ORDER BY period_date DESC) AS rn
          FROM rollup_monthly WINDOW w AS (PARTITION BY provider_code ORDER BY period_date))
    WHERE rn = 1
),
rollup_parts AS (
    SELECT *,
        CASE WHEN pct_within_18wk IS NOT NULL
             THEN least(greatest(92.0 - pct_within_18wk, 0.0) / 92.0 * 40.0, 40.0) END AS score_rtt,
        CASE WHEN total_waiting IS NOT NULL THEN ww_pscore(30,
            rank() OVER (ORDER BY total_waiting NULLS LAST) - 1,
            count(*) OVER (PARTITION BY total_waiting), count(total_waiting) OVER ()) END AS score_backlog,
        CASE WHEN gt52_weeks IS NOT NULL THEN ww_pscore(20,
            rank() OVER (ORDER BY gt52_weeks NULLS LAST) - 1,
            count(*) OVER (PARTITION BY gt52_weeks), count(gt52_weeks) OVER ()) END AS score_52wk,
        CASE WHEN backlog_mom_pct IS NOT NULL THEN ww_pscore(10,
            rank() OVER (ORDER BY growth_floor NULLS LAST) - 1,
            count(*) OVER (PARTITION BY growth_floor),
            count(backlog_mom_pct) OVER ()) END AS score_growth
    FROM (SELECT *, CASE WHEN backlog_mom_pct IS NOT NULL THEN greatest(backlog_mom_pct, 0.0) END AS growth_floor
          FROM rollup_snapshot)
),
rollup_risk AS (
    SELECT *, CASE WHEN composite_risk_score <= 40 THEN 'LOW' WHEN composite_risk_score <= 70 THEN 'MEDIUM'
                   WHEN composite_risk_score IS NOT NULL THEN 'HIGH' END AS risk_band
    FROM (SELECT *,
            CASE WHEN pct_within_18wk IS NOT NULL AND score_backlog IS NOT NULL AND score_52wk IS NOT NULL
                      AND score_growth IS NOT NULL
                 THEN CAST(least(greatest(ww_round_even(
                          least(greatest(9200 - ww_h(pct_within_18wk), 0) * 4000, 4000 * 9200)
                          + (ww_h(score_backlog) + ww_h(score_52wk) + ww_h(score_growth)) * 9200, 9200), 0), 10000)
                      AS DOUBLE) / 100 END AS composite_risk_score
          FROM rollup_parts)
)
