-- with warehouse_tables
, s AS (
    SELECT DISTINCT ON (delivery_id) adverts.id AS id, captured_at, delivery_id, adverts.status AS status FROM posting_feed
    WHERE captured_at IS NOT NULL AND adverts.id IS NOT NULL
), a AS (
    SELECT row_number() OVER () AS n, * FROM (
        SELECT id AS posting_id, adverts.id AS advert_id, unnest(applicants) AS a FROM postings) WHERE a IS NOT NULL
), t AS (
    SELECT n, posting_id, advert_id, a.firstName AS first_name, a.lastName AS last_name,
           CASE WHEN e.d IS NOT NULL THEN to_timestamp(es.secs) END AS applied_at
    FROM a LEFT JOIN epoch_days e ON e.t = a.applicationDate LEFT JOIN epoch_secs es ON es.t = a.applicationDate
), latest AS (
    SELECT n, max_by(s, (captured_at, delivery_id)) AS s FROM t JOIN s ON s.id = t.advert_id AND s.captured_at <= t.applied_at GROUP BY n
)
SELECT posting_id, advert_id, first_name, last_name, applied_at, l.s.delivery_id AS delivery_id, l.s.status AS status
FROM t LEFT JOIN latest l USING (n)
