WITH e AS (
    SELECT adverts.id AS advert_id, unnest(applicants) AS a FROM postings WHERE adverts.id IS NOT NULL
), secs AS (
    SELECT advert_id, CASE WHEN regexp_matches(a.applicationDate, '^\s*-?[0-9]+(\.[0-9]+)?\s*$')
                   THEN TRY_CAST(regexp_extract(a.applicationDate, '^\s*(-?[0-9]+)', 1) AS BIGINT) END AS s
    FROM e WHERE a IS NOT NULL
), d AS (
    SELECT advert_id, CASE WHEN s BETWEEN -62135596800 AND 253402300799
                           THEN DATE '1970-01-01' + CAST(floor(s / 86400.0) AS INTEGER) END AS day
    FROM secs
)
SELECT advert_id, count(*) AS applications, count(day) AS dated, strftime(min(day), '%Y-%m-%d') AS first_day,
       strftime(max(day), '%Y-%m-%d') AS last_day, CAST(max(day) - min(day) AS INTEGER) AS span_days
FROM d GROUP BY advert_id
