SELECT * FROM (
    WITH accepted AS (
        SELECT file_id, source_file, mapped, header_names,
               row_number() OVER (PARTITION BY source_file ORDER BY landed_at DESC, file_id DESC) AS version,
               count(*) OVER (PARTITION BY source_file) AS n_accepted
        FROM landing_ranked WHERE is_release_name AND has_lines AND accepted
    ),
    pair AS (SELECT * FROM accepted WHERE n_accepted >= 2 AND version <= 2),
    fields AS (
        SELECT p.source_file, p.version, p.mapped,
               list_transform(
                   regexp_extract_all(regexp_replace(l.line, '\r$', ''), '((?:"[^"]*(?:""[^"]*)*")?[^,]*)(?:,|$)', 1),
                   lambda x: CASE WHEN regexp_full_match(x, '"[^"]*(?:""[^"]*)*".*', 's')
                             THEN nullif(replace(regexp_extract(x, '^"([^"]*(?:""[^"]*)*)"', 1), '""', '"')
                                         || regexp_extract(x, '^"[^"]*(?:""[^"]*)*"(.*)$', 1, 's'), '')
                             ELSE nullif(x, '') END) AS v
        FROM release_lines l JOIN pair p USING (file_id)
        WHERE l.line_no > 1
    ),
    sums AS (
        SELECT source_file, version,
               v[list_position(mapped, 'Provider Org Code')] AS provider_code,
               v[list_position(mapped, 'Treatment Function Code')] AS specialty_code,
               v[list_position(mapped, 'RTT Part Description')] AS rtt_part,
               sum(ww_count(v[list_position(mapped, 'Total Waiting')])) AS total,
               sum(ww_count(v[list_position(mapped, 'Gt18Weeks')])) AS gt18,
               sum(ww_count(v[list_position(mapped, 'Gt52Weeks')])) AS gt52
        FROM fields GROUP BY ALL
    ),
    n AS (SELECT * FROM sums WHERE version = 1),
    o AS (SELECT * FROM sums WHERE version = 2)
    SELECT coalesce(n.source_file, o.source_file) AS source_file,
           coalesce(n.provider_code, o.provider_code) AS provider_code,
           coalesce(n.specialty_code, o.specialty_code) AS specialty_code,
           coalesce(n.rtt_part, o.rtt_part) AS rtt_part,
           CASE WHEN o.source_file IS NULL THEN 'added' WHEN n.source_file IS NULL THEN 'removed'
                ELSE 'changed' END AS change,
           CAST(o.total AS BIGINT) AS old_total, CAST(n.total AS BIGINT) AS new_total,
           CAST(o.gt18 AS BIGINT) AS old_gt18, CAST(n.gt18 AS BIGINT) AS new_gt18,
           CAST(o.gt52 AS BIGINT) AS old_gt52, CAST(n.gt52 AS BIGINT) AS new_gt52
    FROM n FULL OUTER JOIN o
      ON n.source_file = o.source_file AND n.provider_code IS NOT DISTINCT FROM o.provider_code
     AND n.specialty_code IS NOT DISTINCT FROM o.specialty_code AND n.rtt_part IS NOT DISTINCT FROM o.rtt_part
    WHERE n.source_file IS NULL OR o.source_file IS NULL
       OR n.total IS DISTINCT FROM o.total OR n.gt18 IS DISTINCT FROM o.gt18 OR n.gt52 IS DISTINCT FROM o.gt52
)
