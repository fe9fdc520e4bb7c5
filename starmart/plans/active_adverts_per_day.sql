-- with warehouse_tables
SELECT strftime(day, '%Y-%m-%d') AS day_date, count(DISTINCT id) AS adverts FROM (
    SELECT a.id, CAST(unnest(generate_series(CAST(p.day_date AS TIMESTAMP),
                  CAST(p.day_date AS TIMESTAMP) + (CAST(a.activedays AS INTEGER) - 1) * INTERVAL 1 DAY,
                  INTERVAL 1 DAY)) AS DATE) AS day
    FROM dt_advert a JOIN dt_date_advert p ON p.dateadvertid = a.dateadvertid
    WHERE CAST(a.activedays AS INTEGER) >= 1)
GROUP BY day
