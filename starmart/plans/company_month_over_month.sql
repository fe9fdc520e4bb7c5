-- with warehouse_tables
, m AS (
    SELECT c.company, d.year, d.month, d.year * 12 + d.month - 1 AS idx, count(*) AS applications
    FROM ft_applicants f JOIN dt_company c USING (companyid) JOIN dt_date d USING (dateid)
    GROUP BY c.company, d.year, d.month)
SELECT m.company, m.year, m.month, m.applications, coalesce(p.applications, 0) AS previous,
       m.applications - coalesce(p.applications, 0) AS change
FROM m LEFT JOIN m p ON p.company = m.company AND p.idx = m.idx - 1
