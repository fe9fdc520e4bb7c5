-- with warehouse_tables
SELECT 'ft_applicants.companyid -> dt_company.companyid' AS relationship,
       count(*) FILTER (WHERE companyid IS NULL OR companyid NOT IN (SELECT companyid FROM dt_company)) AS orphan_rows
FROM ft_applicants
UNION ALL
SELECT 'ft_applicants.advertid -> dt_advert.advertid',
       count(*) FILTER (WHERE advertid IS NULL OR advertid NOT IN (SELECT advertid FROM dt_advert)) FROM ft_applicants
UNION ALL
SELECT 'ft_applicants.dateid -> dt_date.dateid',
       count(*) FILTER (WHERE dateid IS NULL OR dateid NOT IN (SELECT dateid FROM dt_date)) FROM ft_applicants
UNION ALL
SELECT 'dt_advert.dateadvertid -> dt_date_advert.dateadvertid',
       count(*) FILTER (WHERE dateadvertid IS NULL OR dateadvertid NOT IN (SELECT dateadvertid FROM dt_date_advert))
FROM dt_advert
