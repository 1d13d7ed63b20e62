-- Shared CTEs for provider scoring: growth, snapshot, risk, trajectory.
growth AS (
    SELECT *, CASE WHEN lag(total_waiting) OVER w <> 0
                   THEN (total_waiting / lag(total_waiting) OVER w - 1) * 100 END AS backlog_mom_pct
    FROM facts
    WINDOW w AS (PARTITION BY provider_code, specialty_code
                 ORDER BY period_date, rtt_part NULLS FIRST, source_file, line_no)
),
snapshot AS (
    SELECT DISTINCT provider_code,
        last_value(period_date IGNORE NULLS) OVER w AS period_date,
        last_value(specialty_code IGNORE NULLS) OVER w AS specialty_code,
        last_value(rtt_part IGNORE NULLS) OVER w AS rtt_part,
        last_value(total_waiting IGNORE NULLS) OVER w AS total_waiting,
        last_value(gt52_weeks IGNORE NULLS) OVER w AS gt52_weeks,
        last_value(pct_within_18wk IGNORE NULLS) OVER w AS pct_within_18wk,
        last_value(backlog_mom_pct IGNORE NULLS) OVER w AS backlog_mom_pct
    FROM growth
    WINDOW w AS (PARTITION BY provider_code
                 ORDER BY period_date, specialty_code NULLS FIRST, rtt_part NULLS FIRST, source_file, line_no
                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
),
risk_parts AS (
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
          FROM snapshot)
),
risk AS (
    SELECT *, CASE WHEN composite_risk_score <= 40 THEN 'LOW' WHEN composite_risk_score <= 70 THEN 'MEDIUM'
                   WHEN composite_risk_score IS NOT NULL THEN 'HIGH' END AS risk_band
    FROM (SELECT *,
            CASE WHEN pct_within_18wk IS NOT NULL AND score_backlog IS NOT NULL AND score_52wk IS NOT NULL
                      AND score_growth IS NOT NULL
                 THEN CAST(least(greatest(ww_round_even(
                          least(greatest(9200 - ww_h(pct_within_18wk), 0) * 4000, 4000 * 9200)
                          + (ww_h(score_backlog) + ww_h(score_52wk) + ww_h(score_growth)) * 9200, 9200), 0), 10000)
                      AS DOUBLE) / 100 END AS composite_risk_score
          FROM risk_parts)
),
monthly_pct AS (
    SELECT provider_code, period_date, sum(ww_h(pct_within_18wk)) AS s, count(pct_within_18wk) AS c
    FROM facts GROUP BY provider_code, period_date
),
improvement AS (
    SELECT provider_code, period_date, s, c,
           CASE WHEN c > 0 THEN CAST(s AS DOUBLE) / (c * 100) END AS monthly_pct,
           CASE WHEN c > 0 AND lag(c, 1) OVER w > 0 AND lag(c, 2) OVER w > 0 AND lag(c, 3) OVER w > 0
                THEN s * lag(c, 3) OVER w - lag(s, 3) OVER w * c END AS rate_num,
           CASE WHEN c > 0 AND lag(c, 1) OVER w > 0 AND lag(c, 2) OVER w > 0 AND lag(c, 3) OVER w > 0
                THEN 300 * c * lag(c, 3) OVER w END AS rate_den
    FROM monthly_pct
    WINDOW w AS (PARTITION BY provider_code ORDER BY period_date)
),
trajectory AS (
    SELECT provider_code, period_date, pct_within_18wk, improvement_rate, gap_to_target, months_to_92pct,
           coalesce(months_to_92pct <= 14, false) AS on_track_by_mar_2025
    FROM (SELECT provider_code, period_date, pct_within_18wk, improvement_rate,
                 CASE WHEN c_p IS NOT NULL THEN greatest(9200 * c_p - s_p, 0) / (100.0 * c_p) END AS gap_to_target,
                 CASE WHEN improvement_rate IS NULL OR improvement_rate <= 1e-9 THEN 999.0
                      WHEN c_p IS NOT NULL
                      THEN CAST(ww_round_even(CAST(greatest(9200 * c_p - s_p, 0) AS HUGEINT) * rate_den,
                                              CAST(c_p AS HUGEINT) * 100 * rate_num) AS DOUBLE) END AS months_to_92pct
          FROM (SELECT provider_code, max(period_date) AS period_date,
                       arg_max(s, CASE WHEN c > 0 THEN period_date END) AS s_p,
                       arg_max(c, CASE WHEN c > 0 THEN period_date END) AS c_p,
                       arg_max(monthly_pct, CASE WHEN c > 0 THEN period_date END) AS pct_within_18wk,
                       arg_max(rate_num, CASE WHEN rate_num IS NOT NULL THEN period_date END) AS rate_num,
                       arg_max(rate_den, CASE WHEN rate_num IS NOT NULL THEN period_date END) AS rate_den,
                       arg_max(CAST(rate_num AS DOUBLE) / rate_den,
                               CASE WHEN rate_num IS NOT NULL THEN period_date END) AS improvement_rate
                FROM improvement GROUP BY provider_code))
),
provider_scores AS (
    SELECT r.provider_code, r.period_date, r.total_waiting, r.gt52_weeks, r.pct_within_18wk, r.backlog_mom_pct,
           r.score_rtt, r.score_backlog, r.score_52wk, r.score_growth, r.composite_risk_score, r.risk_band,
           t.months_to_92pct, t.on_track_by_mar_2025
    FROM risk r LEFT JOIN trajectory t USING (provider_code)
)
