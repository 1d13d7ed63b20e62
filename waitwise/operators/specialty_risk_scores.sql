SELECT provider_code AS specialty, r.period_date, r.total_waiting, r.gt52_weeks, pct_within_18wk, backlog_mom_pct,
       score_rtt, score_backlog, score_52wk, score_growth, composite_risk_score, risk_band,
       CAST(CASE WHEN composite_risk_score IS NOT NULL
                 THEN rank() OVER (ORDER BY composite_risk_score DESC NULLS LAST) END AS INTEGER) AS risk_rank,
       CAST(rank() OVER (ORDER BY over_18 * 100 / r.total_waiting DESC) AS INTEGER) AS long_wait_rank
FROM rollup_risk r
JOIN (SELECT specialty_name, CAST(sum(gt18_weeks) AS DOUBLE) AS over_18 FROM facts
      WHERE period_date = (SELECT max(period_date) FROM facts) GROUP BY specialty_name) w
  ON w.specialty_name IS NOT DISTINCT FROM r.provider_code
