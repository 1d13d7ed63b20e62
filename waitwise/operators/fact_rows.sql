-- Processed monthly facts from the raw rows.
facts_typed AS (
    SELECT source_file, line_no, period, provider_code, provider_name, specialty_code, specialty_name, rtt_part,
           provider_parent_code,
           ww_count(total_waiting) AS total_waiting, ww_count(gt18_weeks) AS gt18_weeks,
           ww_count(gt52_weeks) AS gt52_weeks, ww_period(period) AS period_date
    FROM raw_rows
),
succession_pick AS (
    SELECT predecessor_code, successor_code, change_type FROM (
        SELECT *, row_number() OVER (PARTITION BY predecessor_code
                                     ORDER BY effective_date DESC NULLS LAST, recorded_at DESC NULLS LAST,
                                              successor_code ASC NULLS LAST, change_type ASC NULLS LAST) AS rn
        FROM org_successions WHERE predecessor_code IS NOT NULL)
    WHERE rn = 1
),
facts AS (
    SELECT t.source_file, t.line_no, t.period, t.provider_code, t.provider_name, t.specialty_code,
           t.specialty_name, t.rtt_part, t.provider_parent_code, t.total_waiting, t.gt18_weeks, t.gt52_weeks,
           t.period_date, CAST(year(t.period_date) AS INTEGER) AS period_year,
           CAST(month(t.period_date) AS INTEGER) AS period_month,
           t.total_waiting - t.gt18_weeks AS within_18_weeks,
           ww_pct_even(t.total_waiting - t.gt18_weeks, t.total_waiting) AS pct_within_18wk,
           coalesce(ww_pct_even(t.total_waiting - t.gt18_weeks, t.total_waiting) >= 92, false) AS meets_92_standard,
           ww_pct_even(t.gt52_weeks, t.total_waiting) AS pct_over_52wk,
           s.predecessor_code IS NOT NULL AS is_pre_merger_code,
           s.successor_code AS successor_org_code
    FROM facts_typed t LEFT JOIN succession_pick s ON t.provider_code = s.predecessor_code
    WHERE t.period_date IS NOT NULL AND t.provider_code IS NOT NULL
      AND NOT starts_with(t.provider_code, 'Q') AND t.total_waiting > 0
)
