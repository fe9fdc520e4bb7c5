-- with warehouse_tables
SELECT c.city, count(DISTINCT f.applicantid) AS applications
FROM ft_applicants f JOIN dt_company c USING (companyid)
GROUP BY c.city
