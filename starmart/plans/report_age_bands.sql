-- with warehouse_tables
SELECT CASE WHEN age // 10 = 1 THEN '18 - 19'
            ELSE CAST((age // 10) * 10 AS VARCHAR) || ' - ' || CAST(age // 10 AS VARCHAR) || '9' END AS age_range,
       count(DISTINCT applicantid) AS applications
FROM ft_applicants WHERE age > 0
GROUP BY age // 10
