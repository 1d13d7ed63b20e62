SELECT * FROM (
    SELECT period_date, provider_code, rtt_part,
           CAST(sum(low) FILTER (WHERE is_total) AS BIGINT) AS total_low,
           CAST(sum(high) FILTER (WHERE is_total) AS BIGINT) AS total_high,
           CAST(sum(low) FILTER (WHERE NOT is_total) AS BIGINT) AS detail_low,
           CAST(sum(high) FILTER (WHERE NOT is_total) AS BIGINT) AS detail_high
    FROM (SELECT ww_period(period) AS period_date, provider_code, lower(rtt_part) AS rtt_part,
                 specialty_code IS NOT DISTINCT FROM 'X999' AS is_total,
                 CASE WHEN ww_trim(total_waiting) = '*' THEN 1 ELSE ww_count(total_waiting) END AS low,
                 CASE WHEN ww_trim(total_waiting) = '*' THEN 4 ELSE ww_count(total_waiting) END AS high
          FROM raw_rows WHERE provider_code IS NOT NULL AND NOT starts_with(provider_code, 'Q'))
    WHERE period_date IS NOT NULL
    GROUP BY period_date, provider_code, rtt_part)
WHERE total_low IS NULL OR detail_low IS NULL OR total_low > detail_high OR detail_low > total_high
