-- with warehouse_tables
SELECT 'vw_report_1' AS view_name, count(*) AS rows FROM (
    SELECT DISTINCT c.company FROM ft_applicants f JOIN dt_company c USING (companyid) JOIN dt_advert a USING (advertid))
UNION ALL
SELECT 'vw_report_2', count(*) FROM (SELECT DISTINCT d.year, d.month, d.day FROM ft_applicants f JOIN dt_date d USING (dateid))
UNION ALL
SELECT 'vw_report_3', count(*) FROM (SELECT DISTINCT c.sector FROM ft_applicants f JOIN dt_company c USING (companyid))
UNION ALL
SELECT 'vw_report_4', count(*) FROM (SELECT DISTINCT age // 10 FROM ft_applicants WHERE age > 0)
UNION ALL
SELECT 'vw_report_5', count(*) FROM (SELECT DISTINCT a.title FROM ft_applicants f JOIN dt_advert a USING (advertid))
UNION ALL
SELECT 'vw_report_6', count(*) FROM (
    SELECT DISTINCT c.company, p.year, p.month, p.day
    FROM ft_applicants f JOIN dt_company c USING (companyid) JOIN dt_advert a USING (advertid)
         JOIN dt_date_advert p ON p.dateadvertid = a.dateadvertid)
