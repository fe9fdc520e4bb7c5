-- with warehouse_tables
SELECT a.title AS job, count(DISTINCT f.applicantid) AS applications
FROM ft_applicants f JOIN dt_advert a USING (advertid)
GROUP BY a.title
