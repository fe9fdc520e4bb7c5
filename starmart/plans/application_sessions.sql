WITH e AS (
    SELECT DISTINCT adverts.id AS advert_id, unnest(applicants) AS a FROM posting_feed
), i AS (
    SELECT DISTINCT advert_id, a.firstName AS first_name, a.lastName AS last_name, a.applicationDate AS t, a.age AS age
    FROM e WHERE a IS NOT NULL AND a.firstName IS NOT NULL AND a.lastName IS NOT NULL
), n AS (
    SELECT *, try_cast(regexp_extract(t, '^\s*(-?[0-9]+)(\.[0-9]+)?\s*$', 1) AS BIGINT) AS secs FROM i
), g AS (
    SELECT *, coalesce(secs - lag(secs) OVER w > 604800, true) AS begins FROM n
    WHERE secs BETWEEN -62135596800 AND 253402300799
    WINDOW w AS (PARTITION BY first_name, last_name ORDER BY secs)
), s AS (
    SELECT *, sum(begins::INT) OVER (PARTITION BY first_name, last_name ORDER BY secs ROWS UNBOUNDED PRECEDING) AS session FROM g
)
SELECT first_name, last_name, to_timestamp(min(secs)) AS started_at, to_timestamp(max(secs)) AS ended_at,
       count(*) AS applications, count(DISTINCT advert_id) AS adverts
FROM s GROUP BY first_name, last_name, session
