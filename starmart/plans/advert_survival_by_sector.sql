-- with warehouse_tables
, s AS (
    SELECT f.adverts.id AS id, captured_at, delivery_id, coalesce(sector, 'no_data') AS sector,
           trim(lower(f.adverts.status), E' \t\n\r\f\x0B') IN ('inactive', 'closed') AS closed,
           date_diff('day', TIMESTAMP '1970-01-01', captured_at::TIMESTAMP) AS seen, f.adverts.publicationDateTime AS t
    FROM posting_feed f WHERE captured_at IS NOT NULL AND f.adverts.id IS NOT NULL
), p AS (
    SELECT s.*, try_cast(regexp_extract(t, '^\s*(-?[0-9]+)(\.[0-9]+)?\s*$', 1) AS BIGINT) // 86400 AS day FROM s
), a AS (
    SELECT id, arg_max({'day': day, 'sector': sector}, (captured_at, delivery_id)) FILTER (day BETWEEN 10957 AND 22280) AS last,
           coalesce(min(seen) FILTER (closed), max(seen)) AS until, bool_or(closed) AS closed
    FROM p GROUP BY id
), d AS (
    SELECT last.sector AS sector, greatest(until - last.day, 0)::INTEGER AS days, coalesce(closed, false) AS closed
    FROM a WHERE last IS NOT NULL
), k AS (
    SELECT sector, days, count(*) FILTER (closed) AS closed,
           sum(count(*)) OVER (PARTITION BY sector ORDER BY days DESC)::BIGINT AS at_risk
    FROM d GROUP BY sector, days
)
SELECT sector, days, at_risk, closed, product(1 - closed / at_risk) OVER (PARTITION BY sector ORDER BY days) AS share_open
FROM k WHERE closed > 0
