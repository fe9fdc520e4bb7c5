-- with warehouse_tables
SELECT 'dt_date' AS table_name, count(*) AS rows FROM dt_date
UNION ALL SELECT 'dt_date_advert', count(*) FROM dt_date_advert
UNION ALL SELECT 'dt_company', count(*) FROM dt_company
UNION ALL SELECT 'dt_advert', count(*) FROM dt_advert
UNION ALL SELECT 'ft_applicants', count(*) FROM ft_applicants
