-- with warehouse_tables
SELECT reason, count(*) AS applications FROM (
    SELECT CASE WHEN s.advert_id = 'no_data' AND s.advert_id NOT IN (SELECT id FROM dt_advert) THEN 'no_advert_id'
                WHEN s.advert_id NOT IN (SELECT id FROM dt_advert) THEN 'advert_not_loaded'
                WHEN s.firmidcrc32 NOT IN (SELECT crc FROM dt_company) THEN 'no_company' END AS reason
    FROM staged s)
WHERE reason IS NOT NULL
GROUP BY reason
