-- with warehouse_tables
SELECT d.year, d.month, count(*) AS advert_rows, count(DISTINCT a.id) AS advert_ids
FROM dt_advert a JOIN dt_date_advert d USING (dateadvertid)
GROUP BY d.year, d.month
