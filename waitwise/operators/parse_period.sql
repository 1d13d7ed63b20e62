SELECT period, ww_period(period) AS period_date,
       CAST(year(ww_period(period)) AS INTEGER) AS period_year,
       CAST(month(ww_period(period)) AS INTEGER) AS period_month,
       count(*) AS n_rows
FROM raw_rows WHERE period IS NOT NULL GROUP BY period
