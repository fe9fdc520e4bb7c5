-- with warehouse_tables
SELECT CAST(isodow(CAST(d.day_date AS DATE)) AS INTEGER) AS weekday, dayname(CAST(d.day_date AS DATE)) AS day_name,
       count(*) AS applications
FROM ft_applicants f JOIN dt_date d USING (dateid)
GROUP BY 1, 2
