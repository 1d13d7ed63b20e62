-- Rows scored by national totals per treatment function: those present in the latest month.
score_input AS (
    SELECT specialty_name AS provider_code, period_date, total_waiting, gt52_weeks, within_18_weeks FROM facts f
    WHERE EXISTS (SELECT 1 FROM facts l WHERE l.period_date = (SELECT max(period_date) FROM facts)
                  AND l.specialty_name IS NOT DISTINCT FROM f.specialty_name)
)
