SELECT 'waiting_list' AS series, period_date AS ds, CAST(sum(total_waiting) AS DOUBLE) AS y FROM facts GROUP BY period_date
