-- with warehouse_tables
SELECT sector, count(*) AS applications, CAST(min(days) AS INTEGER) AS min_days, CAST(max(days) AS INTEGER) AS max_days,
       avg(days) AS avg_days, count(*) FILTER (WHERE days < 0) AS early
FROM (SELECT c.sector, CAST(d.day_date AS DATE) - CAST(p.day_date AS DATE) AS days
      FROM ft_applicants f JOIN dt_company c USING (companyid) JOIN dt_advert a USING (advertid)
           JOIN dt_date d ON d.dateid = f.dateid JOIN dt_date_advert p ON p.dateadvertid = a.dateadvertid
      WHERE f.dateid <> 0)
GROUP BY sector
