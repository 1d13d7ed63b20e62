-- Landings with their header analysis and status, and the raw rows of used landings.
landing_headers AS (
    SELECT f.file_id, f.source_file, f.landed_at,
           coalesce(regexp_full_match(f.source_file, 'RTT_.*\.csv', 's'), false) AS is_release_name,
           h.line IS NOT NULL AS has_lines,
           coalesce(starts_with(h.line, chr(65279)), false) AS has_bom,
           CASE WHEN h.line IS NULL THEN CAST([] AS VARCHAR[])
                ELSE list_transform(string_split(regexp_replace(h.line, '^' || chr(65279), ''), ','),
                                    lambda x: ww_trim(x)) END AS header_names
    FROM release_files f
    LEFT JOIN (SELECT file_id, line FROM release_lines WHERE line_no = 1) h USING (file_id)
),
landing_mapped AS (
    SELECT *,
           list_transform(header_names, lambda x: CASE x WHEN 'Gt 18 Weeks' THEN 'Gt18Weeks'
                                                    WHEN 'Gt 52 Weeks' THEN 'Gt52Weeks'
                                                    WHEN '>=18 Weeks' THEN 'Gt18Weeks'
                                                    WHEN '>=52 Weeks' THEN 'Gt52Weeks'
                                                    ELSE x END) AS mapped
    FROM landing_headers
),
landing_checked AS (
    SELECT *,
           CAST(CASE WHEN list_contains(header_names, 'Gt 18 Weeks') THEN 1
                     WHEN list_contains(header_names, '>=18 Weeks') THEN 2
                     WHEN list_contains(header_names, 'Gt18Weeks') THEN 3 END AS INTEGER) AS layout,
           list_sort(list_filter(['Period', 'Provider Org Code', 'Provider Org Name', 'Treatment Function Code',
                                  'Treatment Function Name', 'RTT Part Description', 'Total Waiting',
                                  'Gt18Weeks', 'Gt52Weeks'],
                                 lambda c: NOT list_contains(mapped, c))) AS missing_columns,
           list_sort(list_filter(header_names,
                                 lambda x: NOT list_contains(['Period', 'Provider Org Code', 'Provider Org Name',
                                                         'Treatment Function Code', 'Treatment Function Name',
                                                         'RTT Part Description', 'Total Waiting', 'Gt18Weeks',
                                                         'Gt52Weeks', 'Gt 18 Weeks', 'Gt 52 Weeks',
                                                         '>=18 Weeks', '>=52 Weeks'], x))) AS extra_columns
    FROM landing_mapped
),
landing_ranked AS (
    SELECT *, len(missing_columns) = 0 AS accepted,
           row_number() OVER (PARTITION BY source_file, (is_release_name AND has_lines AND len(missing_columns) = 0)
                              ORDER BY landed_at DESC, file_id DESC) AS rk
    FROM landing_checked
),
landing_status AS (
    SELECT *,
           CASE WHEN NOT is_release_name THEN 'not a release name'
                WHEN NOT has_lines THEN 'empty'
                WHEN NOT accepted THEN 'bad header'
                WHEN rk > 1 THEN 'superseded' END AS reason
    FROM landing_ranked
),
raw_fields AS (
    SELECT s.source_file, l.line_no, s.mapped, s.header_names,
           list_transform(
               regexp_extract_all(regexp_replace(l.line, '\r$', ''), '((?:"[^"]*(?:""[^"]*)*")?[^,]*)(?:,|$)', 1),
               lambda x: CASE WHEN regexp_full_match(x, '"[^"]*(?:""[^"]*)*".*', 's')
                         THEN nullif(replace(regexp_extract(x, '^"([^"]*(?:""[^"]*)*)"', 1), '""', '"')
                                     || regexp_extract(x, '^"[^"]*(?:""[^"]*)*"(.*)$', 1, 's'), '')
                         ELSE nullif(x, '') END) AS v
    FROM release_lines l JOIN landing_status s USING (file_id)
    WHERE s.reason IS NULL AND l.line_no > 1
),
raw_rows AS (
    SELECT source_file, line_no,
           v[list_position(mapped, 'Period')] AS period,
           v[list_position(mapped, 'Provider Org Code')] AS provider_code,
           v[list_position(mapped, 'Provider Org Name')] AS provider_name,
           v[list_position(mapped, 'Treatment Function Code')] AS specialty_code,
           v[list_position(mapped, 'Treatment Function Name')] AS specialty_name,
           v[list_position(mapped, 'RTT Part Description')] AS rtt_part,
           v[list_position(mapped, 'Total Waiting')] AS total_waiting,
           v[list_position(mapped, 'Gt18Weeks')] AS gt18_weeks,
           v[list_position(mapped, 'Gt52Weeks')] AS gt52_weeks,
           v[list_position(header_names, 'Provider Parent Org Code')] AS provider_parent_code
    FROM raw_fields
)
