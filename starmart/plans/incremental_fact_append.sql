WITH e AS (
    SELECT ingested_at, delivery_id, adverts.id AS advert_id, unnest(applicants) AS a FROM posting_feed
), ids AS (
    SELECT advert_id, a.firstName AS first_name, a.lastName AS last_name, a.applicationDate AS application_text,
           a.age AS age, ingested_at, delivery_id
    FROM e WHERE a IS NOT NULL
)
SELECT advert_id, first_name, last_name, application_text, age, min(ingested_at) AS first_ingested_at,
       arg_min(delivery_id, (ingested_at, delivery_id)) AS first_delivery_id
FROM ids
GROUP BY advert_id, first_name, last_name, application_text, age
