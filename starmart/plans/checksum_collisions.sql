-- with warehouse_tables
SELECT c.firmidcrc32, c.spellings, coalesce(s.n, 0) * (c.spellings - 1) AS extra_fact_rows
FROM (SELECT firmidcrc32, count(*) AS spellings FROM dt_company GROUP BY firmidcrc32 HAVING count(*) >= 2) c
LEFT JOIN (SELECT CAST(firmidcrc32 AS VARCHAR) AS firmidcrc32, count(*) AS n FROM staged GROUP BY 1) s
       USING (firmidcrc32)
