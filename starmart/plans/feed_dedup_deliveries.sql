SELECT delivery_id, any_value(ingested_at) AS ingested_at, any_value(source_file) AS source_file,
       any_value(adverts.id) AS advert_id, count(*) AS copies
FROM posting_feed GROUP BY delivery_id
