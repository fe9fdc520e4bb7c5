-- with warehouse_tables
SELECT CASE grouping(c.sector, d.year, d.month) WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'sector'
            ELSE 'all' END AS level,
       c.sector, d.year, d.month, count(*) AS applications
FROM ft_applicants f JOIN dt_company c USING (companyid) JOIN dt_date d USING (dateid)
GROUP BY ROLLUP (c.sector, d.year, d.month)
