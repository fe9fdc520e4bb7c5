-- with warehouse_tables
SELECT CAST(d.year AS VARCHAR) AS year, lpad(CAST(d.month AS VARCHAR), 2, '0') AS month,
       lpad(CAST(d.day AS VARCHAR), 2, '0') AS day, count(DISTINCT f.applicantid) AS applications
FROM ft_applicants f JOIN dt_date d USING (dateid)
GROUP BY d.year, d.month, d.day
