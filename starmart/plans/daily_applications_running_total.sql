-- with warehouse_tables
SELECT company, day_date, applications,
       CAST(sum(applications) OVER (PARTITION BY company ORDER BY day_date ROWS UNBOUNDED PRECEDING) AS BIGINT) AS running_total
FROM (SELECT c.company, d.day_date, count(*) AS applications
      FROM ft_applicants f JOIN dt_company c USING (companyid) JOIN dt_date d USING (dateid)
      GROUP BY c.company, d.day_date)
