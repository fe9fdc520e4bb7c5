SELECT id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS versions FROM (
    SELECT id, company, city, sector, title, benefits, adverts, applicants, count(*) AS n
    FROM postings WHERE id IS NOT NULL
    GROUP BY ALL)
GROUP BY id
HAVING sum(n) >= 2
