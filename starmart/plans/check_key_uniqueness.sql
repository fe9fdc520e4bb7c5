-- with warehouse_tables
SELECT 'dt_company.companyid' AS key_column, CAST(companyid AS VARCHAR) AS key_value, count(*) AS rows
FROM dt_company GROUP BY companyid HAVING companyid IS NULL OR count(*) > 1
UNION ALL
SELECT 'dt_company.firmidcrc32', firmidcrc32, count(*) FROM dt_company
GROUP BY firmidcrc32 HAVING firmidcrc32 IS NULL OR count(*) > 1
UNION ALL
SELECT 'dt_advert.advertid', CAST(advertid AS VARCHAR), count(*) FROM dt_advert
GROUP BY advertid HAVING advertid IS NULL OR count(*) > 1
UNION ALL
SELECT 'dt_advert.id', id, count(*) FROM dt_advert GROUP BY id HAVING id IS NULL OR count(*) > 1
UNION ALL
SELECT 'dt_date.dateid', CAST(dateid AS VARCHAR), count(*) FROM dt_date
GROUP BY dateid HAVING dateid IS NULL OR count(*) > 1
UNION ALL
SELECT 'ft_applicants.applicantid', CAST(applicantid AS VARCHAR), count(*) FROM ft_applicants
GROUP BY applicantid HAVING applicantid IS NULL OR count(*) > 1
