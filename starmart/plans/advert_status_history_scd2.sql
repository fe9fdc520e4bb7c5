WITH s AS (
    SELECT DISTINCT ON (delivery_id) adverts.id AS advert_id, captured_at, delivery_id,
           coalesce(adverts.status, 'no_data') AS status
    FROM posting_feed WHERE captured_at IS NOT NULL AND adverts.id IS NOT NULL
), p AS (
    SELECT *, lag(status) OVER (PARTITION BY advert_id ORDER BY captured_at, delivery_id) AS prev,
           row_number() OVER (PARTITION BY advert_id ORDER BY captured_at, delivery_id) AS rn
    FROM s
), r AS (
    SELECT *, sum(CASE WHEN rn = 1 OR prev <> status THEN 1 ELSE 0 END)
                  OVER (PARTITION BY advert_id ORDER BY captured_at, delivery_id ROWS UNBOUNDED PRECEDING) AS version
    FROM p
), v AS (
    SELECT advert_id, version, any_value(status) AS status, min(captured_at) AS valid_from FROM r GROUP BY advert_id, version
)
SELECT advert_id, CAST(version AS INTEGER) AS version, status, valid_from,
       lead(valid_from) OVER (PARTITION BY advert_id ORDER BY version) AS valid_to,
       lead(valid_from) OVER (PARTITION BY advert_id ORDER BY version) IS NULL AS is_current
FROM v
