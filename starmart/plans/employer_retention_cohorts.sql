-- with warehouse_tables
, seen AS (
    SELECT DISTINCT lower(regexp_replace(regexp_replace(company, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS employer,
           year(e.d) * 12 + month(e.d) - 1 AS m
    FROM postings p JOIN epoch_days e ON e.t = p.adverts.publicationDateTime
    WHERE company IS NOT NULL AND e.d BETWEEN DATE '2000-01-01' AND DATE '2031-01-01'
), started AS (SELECT employer, min(m) AS c FROM seen GROUP BY employer),
sizes AS (SELECT c, count(*) AS employers FROM started GROUP BY c),
months AS (SELECT c, employers, unnest(range(0, (SELECT max(m) FROM seen) - c + 1)) AS k FROM sizes)
SELECT printf('%04d-%02d', c // 12, c % 12 + 1) AS cohort_month, CAST(k AS INTEGER) AS months_since, employers,
       (SELECT count(*) FROM seen JOIN started USING (employer) WHERE started.c = months.c AND m = months.c + k) AS active
FROM months
