SELECT source_file, line_no, provider_code, specialty_code, rtt_part, period_date, total_waiting,
       CASE WHEN lag(total_waiting) OVER w <> 0
            THEN (total_waiting / lag(total_waiting) OVER w - 1) * 100 END AS backlog_mom_pct
FROM facts
WINDOW w AS (PARTITION BY provider_code, specialty_code
             ORDER BY period_date, rtt_part NULLS FIRST, source_file, line_no)
