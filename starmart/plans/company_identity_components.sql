-- with warehouse_tables
, nodes AS (
    SELECT company, city, sector, firmidcrc32,
           row_number() OVER (ORDER BY company, city, sector) AS node
    FROM dt_company
), advert_links AS (
    SELECT DISTINCT adverts.id AS advert_id, coalesce(company, 'no_data') AS company,
           coalesce(city, 'no_data') AS city, coalesce(sector, 'no_data') AS sector
    FROM postings WHERE adverts.id IS NOT NULL
), edges AS (
    SELECT a.node AS x, b.node AS y FROM nodes a JOIN nodes b ON a.firmidcrc32 = b.firmidcrc32
    UNION
    SELECT na.node, nb.node
    FROM advert_links la JOIN advert_links lb ON la.advert_id = lb.advert_id
    JOIN nodes na ON na.company = la.company AND na.city = la.city AND na.sector = la.sector
    JOIN nodes nb ON nb.company = lb.company AND nb.city = lb.city AND nb.sector = lb.sector
), reach AS (
    SELECT x AS node, min(y) AS label FROM (
        WITH RECURSIVE walk(x, y) AS (
            SELECT node, node FROM nodes
            UNION
            SELECT w.x, e.y FROM walk w JOIN edges e ON e.x = w.y
        )
        SELECT x, y FROM walk)
    GROUP BY x
), sizes AS (
    SELECT label, count(*) AS component_size FROM reach GROUP BY label
)
SELECT n.company, n.city, n.sector, r.company || '|' || r.city || '|' || r.sector AS representative,
       s.component_size
FROM reach JOIN nodes n ON n.node = reach.node JOIN nodes r ON r.node = reach.label
JOIN sizes s ON s.label = reach.label
