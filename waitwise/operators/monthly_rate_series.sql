SELECT 'rtt_rate' AS series, period_date AS ds,
       CAST(sum(within_18_weeks) * 100 AS DOUBLE) / CAST(sum(total_waiting) AS DOUBLE) AS y
FROM facts GROUP BY period_date
