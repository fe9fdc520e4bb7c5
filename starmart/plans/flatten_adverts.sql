SELECT id AS postingid, adverts.id AS advert_id, adverts.activeDays AS active_days, adverts.applyUrl AS apply_url,
       adverts.publicationDateTime AS publication_text, adverts.status AS status,
       CASE WHEN benefits IS NULL THEN NULL
            ELSE array_to_string(list_filter(benefits, lambda x: x IS NOT NULL), '|') END AS benefits
FROM postings
