-- with warehouse_tables
SELECT CAST(coalesce(d.year, 0) AS INTEGER) AS year, CAST(coalesce(d.month, 0) AS INTEGER) AS month, count(*) AS rows
FROM ft_applicants f LEFT JOIN dt_date d USING (dateid)
GROUP BY 1, 2
