WITH per_app AS (
    SELECT coalesce(sector, 'no_data') AS sector, list_distinct(list_filter(
             list_transform(a.skills, lambda x: lower(regexp_replace(x, '^\s+|\s+$', '', 'g'))),
             lambda x: x IS NOT NULL AND x <> '')) AS s
    FROM (SELECT sector, unnest(applicants) AS a FROM postings) WHERE a IS NOT NULL
), g AS (
    SELECT sector, skill, count(*) AS applications FROM (SELECT sector, unnest(s) AS skill FROM per_app)
    GROUP BY sector, skill
)
SELECT sector, CAST(rank AS INTEGER) AS rank, skill, applications FROM (
    SELECT *, row_number() OVER (PARTITION BY sector ORDER BY applications DESC, skill) AS rank FROM g)
WHERE rank <= 3
