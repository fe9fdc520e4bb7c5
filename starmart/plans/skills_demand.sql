WITH elems AS (
    SELECT adverts.id AS advert_id, unnest(applicants) AS a FROM postings
), per_app AS (
    SELECT advert_id, list_distinct(list_filter(
             list_transform(a.skills, lambda x: lower(regexp_replace(x, '^\s+|\s+$', '', 'g'))),
             lambda x: x IS NOT NULL AND x <> '')) AS s
    FROM elems WHERE a IS NOT NULL
)
SELECT skill, count(*) AS applications, count(DISTINCT advert_id) AS adverts
FROM (SELECT advert_id, unnest(s) AS skill FROM per_app)
GROUP BY skill
