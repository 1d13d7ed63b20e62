-- Rows scored by whole-provider totals: the processed facts.
score_input AS (SELECT provider_code, period_date, total_waiting, gt52_weeks, within_18_weeks FROM facts)
