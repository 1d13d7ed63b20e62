SELECT * FROM (
WITH months AS (SELECT period_date, sum(total_waiting) AS w FROM facts GROUP BY period_date),
latest AS (SELECT max(period_date) AS d FROM facts),
per_provider AS (
    SELECT provider_code, ww_pct_away(sum(within_18_weeks), sum(total_waiting)) AS p
    FROM facts WHERE period_date = (SELECT d FROM latest) GROUP BY provider_code)
SELECT (SELECT count(DISTINCT provider_code) FROM facts) AS n_providers,
       (SELECT period_date FROM months ORDER BY w DESC, period_date LIMIT 1) AS peak_month,
       (SELECT CAST(max(w) AS BIGINT) FROM months) AS peak_waiting,
       (SELECT d FROM latest) AS latest_month,
       (SELECT ww_pct_away(count(*) FILTER (WHERE p < 92), count(*)) FROM per_provider) AS share_below_target_pct,
       (SELECT provider_code FROM per_provider ORDER BY p DESC, provider_code LIMIT 1) AS best_provider,
       (SELECT max(p) FROM per_provider) AS best_pct,
       (SELECT provider_code FROM per_provider ORDER BY p ASC, provider_code LIMIT 1) AS worst_provider,
       (SELECT min(p) FROM per_provider) AS worst_pct
)
