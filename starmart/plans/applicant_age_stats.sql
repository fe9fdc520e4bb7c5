-- with warehouse_tables
SELECT c.sector, count(*) AS applications, min(f.age) AS min_age, max(f.age) AS max_age, avg(f.age) AS avg_age,
       CAST(quantile_disc(f.age, 0.5) AS INTEGER) AS median_age
FROM ft_applicants f JOIN dt_company c USING (companyid)
WHERE f.age > 0
GROUP BY c.sector
