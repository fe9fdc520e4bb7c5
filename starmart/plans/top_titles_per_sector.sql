-- with warehouse_tables
SELECT sector, CAST(rank AS INTEGER) AS rank, title, applications FROM (
    SELECT sector, title, applications,
           row_number() OVER (PARTITION BY sector ORDER BY applications DESC, title ASC) AS rank
    FROM (SELECT c.sector, a.title, count(*) AS applications
          FROM ft_applicants f JOIN dt_company c USING (companyid) JOIN dt_advert a USING (advertid)
          GROUP BY c.sector, a.title))
WHERE rank <= 5
