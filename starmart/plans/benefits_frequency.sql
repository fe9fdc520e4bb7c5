WITH sets AS (
    SELECT list_distinct(list_filter(
             list_transform(benefits, lambda x: lower(regexp_replace(x, '^\s+|\s+$', '', 'g'))),
             lambda x: x IS NOT NULL AND x <> '')) AS b
    FROM postings
), offering AS (SELECT b FROM sets WHERE len(b) > 0)
SELECT benefit, count(*) AS postings, count(*) / (SELECT count(*) FROM offering) AS share
FROM (SELECT unnest(b) AS benefit FROM offering)
GROUP BY benefit
