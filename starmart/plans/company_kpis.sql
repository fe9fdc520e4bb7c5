-- with warehouse_tables
SELECT c.company, count(DISTINCT c.city) AS cities, count(DISTINCT c.sector) AS sectors,
       count(DISTINCT a.id) AS adverts, count(*) AS applications,
       count(*) / count(DISTINCT a.id) AS per_advert, min(d.day_date) AS first_day, max(d.day_date) AS last_day
FROM ft_applicants f JOIN dt_company c USING (companyid) JOIN dt_advert a USING (advertid)
     LEFT JOIN dt_date d ON d.dateid = f.dateid
GROUP BY c.company
