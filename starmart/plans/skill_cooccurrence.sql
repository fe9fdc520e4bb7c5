WITH per_app AS (
    SELECT list_sort(list_distinct(list_filter(
             list_transform(a.skills, lambda x: lower(regexp_replace(x, '^\s+|\s+$', '', 'g'))),
             lambda x: x IS NOT NULL AND x <> ''))) AS s
    FROM (SELECT unnest(applicants) AS a FROM postings) WHERE a IS NOT NULL
), items AS (
    SELECT row_number() OVER () AS app, s FROM per_app
), flat AS (
    SELECT app, unnest(s) AS skill FROM items
)
SELECT x.skill AS skill_a, y.skill AS skill_b, count(*) AS applicants
FROM flat x JOIN flat y ON x.app = y.app AND x.skill < y.skill
GROUP BY x.skill, y.skill
