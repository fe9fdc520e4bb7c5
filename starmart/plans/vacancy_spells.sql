-- with warehouse_tables
, open_days AS (
    SELECT DISTINCT CAST(k.crc AS VARCHAR) AS firmidcrc32,
           lower(regexp_replace(regexp_replace(coalesce(p.title, 'no_data'), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS t,
           CAST(e.d - DATE '1970-01-01' AS BIGINT) AS s, CAST(e.d - DATE '1970-01-01' AS BIGINT) + p.adverts.activeDays - 1 AS f,
           p.adverts.id AS id
    FROM postings p JOIN epoch_days e ON e.t = p.adverts.publicationDateTime
    JOIN checksums k ON k.norm = lower(regexp_replace(
        coalesce(company, 'no_data') || coalesce(city, 'no_data') || coalesce(sector, 'no_data'), '[^A-Za-z0-9]+', '', 'g'))
    WHERE p.adverts.id IS NOT NULL AND p.adverts.activeDays >= 1 AND e.d BETWEEN DATE '2000-01-01' AND DATE '2031-01-01'
), marked AS (
    SELECT *, CASE WHEN s <= max(f) OVER (PARTITION BY firmidcrc32, t ORDER BY s, f, id
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + 1 THEN 0 ELSE 1 END AS fresh
    FROM open_days
), spells AS (
    SELECT *, sum(fresh) OVER (PARTITION BY firmidcrc32, t ORDER BY s, f, id ROWS UNBOUNDED PRECEDING) AS spell FROM marked
)
SELECT firmidcrc32, t AS normalized_title, strftime(DATE '1970-01-01' + CAST(min(s) AS INTEGER), '%Y-%m-%d') AS start_day,
       max(f) - min(s) + 1 AS days_open, count(DISTINCT id) AS adverts
FROM spells GROUP BY firmidcrc32, t, spell
