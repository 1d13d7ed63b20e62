SELECT provider_code, specialty_code, rtt_part, period_date, total_waiting,
       CASE WHEN lag(total_waiting) OVER w <> 0 THEN (total_waiting / lag(total_waiting) OVER w - 1) * 100 END
           AS backlog_mom_pct
FROM (SELECT coalesce(successor_org_code, provider_code) AS provider_code, specialty_code, rtt_part, period_date,
             CAST(sum(total_waiting) AS BIGINT) AS total_waiting
      FROM facts GROUP BY ALL)
WINDOW w AS (PARTITION BY provider_code, specialty_code ORDER BY period_date, rtt_part NULLS FIRST)
