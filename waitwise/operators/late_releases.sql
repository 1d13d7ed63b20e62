SELECT source_file, release_month, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       count(*) AS n_landings,
       CAST(timezone('UTC', min(landed_at)) AS DATE) > last_day(release_month + INTERVAL 2 MONTH) AS late,
       count(*) > 1 AS revised
FROM (SELECT *, CAST(try_strptime(regexp_extract(source_file, '^RTT_([0-9]{4}_[0-9]{2})_.*\.csv$', 1), '%Y_%m')
                     AS DATE) AS release_month
      FROM release_files WHERE regexp_full_match(source_file, 'RTT_[0-9]{4}_[0-9]{2}_.*\.csv', 's'))
WHERE release_month IS NOT NULL
GROUP BY source_file, release_month
