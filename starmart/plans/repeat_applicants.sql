WITH e AS (
    SELECT adverts.id AS advert_id, unnest(applicants) AS a FROM postings
), g AS (
    SELECT a.firstName AS first_name, a.lastName AS last_name, count(DISTINCT advert_id) AS adverts,
           count(*) AS applications
    FROM e WHERE a IS NOT NULL AND a.firstName IS NOT NULL AND a.lastName IS NOT NULL
    GROUP BY 1, 2
)
SELECT CAST(rank AS INTEGER) AS rank, first_name, last_name, adverts, applications FROM (
    SELECT *, row_number() OVER (ORDER BY adverts DESC, applications DESC, first_name, last_name) AS rank FROM g)
WHERE rank <= 20
