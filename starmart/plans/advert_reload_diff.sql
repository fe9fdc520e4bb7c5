-- with warehouse_tables
, both_sides AS (
    SELECT id, 'old' AS side, dateadvertid, publicationdatetime, activedays, applyurl, status, benefits, title FROM loaded_adverts
    UNION ALL
    SELECT id, 'new', dateadvertid, publicationdatetime, activedays, applyurl, status, benefits, title FROM dt_advert
), whole AS (
    SELECT id, side, x, v FROM (
        SELECT id, side, unnest([
            {'x': 0, 'v': to_json([dateadvertid::VARCHAR, publicationdatetime, activedays, applyurl, status, benefits, title])},
            {'x': 1, 'v': to_json([dateadvertid::VARCHAR])}, {'x': 2, 'v': to_json([publicationdatetime])},
            {'x': 3, 'v': to_json([activedays])}, {'x': 4, 'v': to_json([applyurl])}, {'x': 5, 'v': to_json([status])},
            {'x': 6, 'v': to_json([benefits])}, {'x': 7, 'v': to_json([title])}], recursive := true)
        FROM both_sides)
), differing AS (
    SELECT DISTINCT id, x FROM (SELECT id, x, v FROM whole GROUP BY id, x, v HAVING count(DISTINCT side) = 1)
), sizes AS (
    SELECT id, count(*) FILTER (side = 'old') AS old_rows, count(*) FILTER (side = 'new') AS new_rows FROM both_sides GROUP BY id
)
SELECT id, CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'changed' END AS change, old_rows, new_rows,
       CASE WHEN old_rows > 0 AND new_rows > 0 THEN list_transform(
           list_sort((SELECT coalesce(list(x), []) FROM differing d WHERE d.id = sizes.id AND x > 0)),
           lambda x: ['dateadvertid', 'publicationdatetime', 'activedays', 'applyurl', 'status', 'benefits', 'title'][x]) END
       AS changed_columns
FROM sizes WHERE id IN (SELECT id FROM differing WHERE x = 0)
