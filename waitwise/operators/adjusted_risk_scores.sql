SELECT provider_code, period_date, total_waiting, gt52_weeks, pct_within_18wk, backlog_mom_pct, score_rtt, score_backlog, score_52wk, score_growth, composite_risk_score, risk_band FROM rollup_risk
