-- with warehouse_tables
SELECT c.company, count(DISTINCT f.applicantid) AS applications, count(DISTINCT f.advertid) AS jobs
FROM ft_applicants f JOIN dt_company c USING (companyid) JOIN dt_advert a USING (advertid)
GROUP BY c.company
