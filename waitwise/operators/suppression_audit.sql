SELECT source_file, count(*) AS n_rows,
       count(*) FILTER (WHERE ww_trim(total_waiting) = '*') AS suppressed_total,
       count(*) FILTER (WHERE ww_trim(total_waiting) <> '' AND ww_trim(total_waiting) <> '*'
                        AND NOT ww_is_number(total_waiting)) AS unreadable_total,
       count(*) FILTER (WHERE total_waiting IS NULL OR ww_trim(total_waiting) = '') AS blank_total,
       count(*) FILTER (WHERE ww_trim(gt18_weeks) = '*') AS suppressed_gt18,
       count(*) FILTER (WHERE ww_trim(gt18_weeks) <> '' AND ww_trim(gt18_weeks) <> '*'
                        AND NOT ww_is_number(gt18_weeks)) AS unreadable_gt18,
       count(*) FILTER (WHERE gt18_weeks IS NULL OR ww_trim(gt18_weeks) = '') AS blank_gt18,
       count(*) FILTER (WHERE ww_trim(gt52_weeks) = '*') AS suppressed_gt52,
       count(*) FILTER (WHERE ww_trim(gt52_weeks) <> '' AND ww_trim(gt52_weeks) <> '*'
                        AND NOT ww_is_number(gt52_weeks)) AS unreadable_gt52,
       count(*) FILTER (WHERE gt52_weeks IS NULL OR ww_trim(gt52_weeks) = '') AS blank_gt52
FROM raw_rows GROUP BY source_file
