-- with warehouse_tables
SELECT 'dt_company' AS target, count(*) AS row_count, CAST(min(1) AS BIGINT) AS min_key, count(*) AS max_key
FROM dt_company
UNION ALL
SELECT 'dt_advert', count(*), 1, count(*) FROM dt_advert
UNION ALL
SELECT 'ft_applicants', count(*), 1, count(*) FROM ft_applicants
