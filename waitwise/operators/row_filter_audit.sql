SELECT source_file, count(*) AS rows_in,
       count(*) FILTER (WHERE rule = 'bad_period') AS bad_period,
       count(*) FILTER (WHERE rule = 'no_provider') AS no_provider,
       count(*) FILTER (WHERE rule = 'rollup_code') AS rollup_code,
       count(*) FILTER (WHERE rule = 'no_waiting') AS no_waiting,
       count(*) FILTER (WHERE rule = 'kept') AS rows_kept
FROM (SELECT source_file,
             CASE WHEN ww_period(period) IS NULL THEN 'bad_period'
                  WHEN provider_code IS NULL THEN 'no_provider'
                  WHEN starts_with(provider_code, 'Q') THEN 'rollup_code'
                  WHEN ww_count(total_waiting) <= 0 THEN 'no_waiting'
                  ELSE 'kept' END AS rule
      FROM raw_rows)
GROUP BY source_file
