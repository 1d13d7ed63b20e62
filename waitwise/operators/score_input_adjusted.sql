-- Rows scored by whole-provider totals: facts restated under successor codes.
score_input AS (SELECT coalesce(successor_org_code, provider_code) AS provider_code, period_date, total_waiting,
                       gt52_weeks, within_18_weeks FROM facts)
