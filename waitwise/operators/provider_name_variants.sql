SELECT n.provider_code, n.n_names, n.names, coalesce(m.n_months_with_several, 0) AS n_months_with_several
FROM (SELECT provider_code, count(DISTINCT provider_name) AS n_names,
             list_sort(list(DISTINCT provider_name) FILTER (WHERE provider_name IS NOT NULL)) AS names
      FROM facts WHERE provider_name IS NOT NULL GROUP BY provider_code HAVING count(DISTINCT provider_name) >= 2) n
LEFT JOIN (SELECT provider_code, count(*) AS n_months_with_several
           FROM (SELECT provider_code, period_date FROM facts WHERE provider_name IS NOT NULL
                 GROUP BY ALL HAVING count(DISTINCT provider_name) >= 2)
           GROUP BY provider_code) m USING (provider_code)
