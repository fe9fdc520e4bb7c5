WITH s AS (
    SELECT DISTINCT ON (delivery_id) adverts.id AS advert_id, captured_at, delivery_id,
           coalesce(lower(regexp_replace(adverts.status, '^\s+|\s+$', '', 'g')), 'missing') AS status
    FROM posting_feed WHERE captured_at IS NOT NULL AND adverts.id IS NOT NULL
), p AS (
    SELECT status, lag(status) OVER (PARTITION BY advert_id ORDER BY captured_at, delivery_id) AS prev FROM s
)
SELECT prev AS from_status, status AS to_status, count(*) AS transitions
FROM p WHERE prev IS NOT NULL AND prev <> status
GROUP BY prev, status
