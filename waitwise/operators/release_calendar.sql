SELECT p.publisher, CAST(m.release_month AS DATE) AS release_month,
       EXISTS (SELECT 1 FROM release_files f
               WHERE f.source_file = 'RTT_' || strftime(m.release_month, '%Y_%m') || '_' || p.publisher || '.csv')
           AS landed,
       coalesce(r.n, 0) > 0 AS loaded, coalesce(r.n, 0) AS n_rows
FROM (SELECT DISTINCT regexp_extract(source_file, '^RTT_[0-9]{4}_[0-9]{2}_(.*)\.csv$', 1) AS publisher
      FROM release_files WHERE regexp_full_match(source_file, 'RTT_[0-9]{4}_(0[1-9]|1[0-2])_.*\.csv', 's')) p
CROSS JOIN (SELECT unnest(generate_series(DATE '2018-01-01', DATE '2024-06-01', INTERVAL 1 MONTH)) AS release_month) m
LEFT JOIN (SELECT source_file, count(*) AS n FROM raw_rows GROUP BY source_file) r
       ON r.source_file = 'RTT_' || strftime(m.release_month, '%Y_%m') || '_' || p.publisher || '.csv'
