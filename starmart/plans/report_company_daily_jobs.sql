-- with warehouse_tables
SELECT c.company, CAST(d.year AS VARCHAR) AS year, lpad(CAST(d.month AS VARCHAR), 2, '0') AS month,
       lpad(CAST(d.day AS VARCHAR), 2, '0') AS day, count(DISTINCT f.advertid) AS jobs_posted
FROM ft_applicants f JOIN dt_company c USING (companyid) JOIN dt_advert a USING (advertid)
     JOIN dt_date_advert d ON d.dateadvertid = a.dateadvertid
GROUP BY c.company, d.year, d.month, d.day
