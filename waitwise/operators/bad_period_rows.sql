SELECT source_file, line_no, period, provider_code,
       CASE WHEN period IS NULL OR ww_trim(period) = '' THEN 'missing' ELSE 'unreadable' END AS reason
FROM raw_rows WHERE ww_period(period) IS NULL
