-- with warehouse_tables
SELECT sector, advert_id, applications,
       CAST(rank() OVER (PARTITION BY sector ORDER BY applications DESC) AS INTEGER) AS rank,
       percent_rank() OVER (PARTITION BY sector ORDER BY applications DESC) AS pct
FROM (SELECT c.sector, a.id AS advert_id, count(*) AS applications
      FROM ft_applicants f JOIN dt_company c USING (companyid) JOIN dt_advert a USING (advertid)
      GROUP BY c.sector, a.id)
