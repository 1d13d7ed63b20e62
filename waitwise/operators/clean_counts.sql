SELECT raw, ww_count(raw) AS value, count(*) AS n_cells
FROM (SELECT total_waiting AS raw FROM raw_rows
      UNION ALL SELECT gt18_weeks FROM raw_rows
      UNION ALL SELECT gt52_weeks FROM raw_rows)
GROUP BY raw
