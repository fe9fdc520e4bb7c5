-- with warehouse_tables
SELECT coalesce(n, 0) AS applications, count(*) AS adverts
FROM dt_advert a LEFT JOIN (SELECT advertid, count(*) AS n FROM ft_applicants GROUP BY advertid) f USING (advertid)
GROUP BY 1
