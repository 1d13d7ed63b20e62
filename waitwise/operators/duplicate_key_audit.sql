SELECT period_date, provider_code, specialty_code, rtt_part, count(*) AS n_rows,
       count(DISTINCT [total_waiting, gt18_weeks, gt52_weeks]) AS n_variants,
       count(DISTINCT [total_waiting, gt18_weeks, gt52_weeks]) = 1 AS identical,
       list_sort(list(DISTINCT source_file)) AS files
FROM facts GROUP BY period_date, provider_code, specialty_code, rtt_part HAVING count(*) > 1
