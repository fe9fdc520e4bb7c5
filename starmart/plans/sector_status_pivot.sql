-- with warehouse_tables
SELECT sector, count(*) FILTER (WHERE s = 'active') AS active, count(*) FILTER (WHERE s = 'inactive') AS inactive,
       count(*) FILTER (WHERE s NOT IN ('active', 'inactive')) AS other, count(*) AS total
FROM (SELECT c.sector, lower(regexp_replace(a.status, '^\s+|\s+$', '', 'g')) AS s
      FROM ft_applicants f JOIN dt_company c USING (companyid) JOIN dt_advert a USING (advertid))
GROUP BY sector
