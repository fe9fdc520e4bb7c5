-- with warehouse_tables
SELECT id, versions, list_sort(list_filter([
         CASE WHEN n_activedays > 1 THEN 'activedays' END, CASE WHEN n_applyurl > 1 THEN 'applyurl' END,
         CASE WHEN n_benefits > 1 THEN 'benefits' END,
         CASE WHEN n_publicationdatetime > 1 THEN 'publicationdatetime' END,
         CASE WHEN n_status > 1 THEN 'status' END, CASE WHEN n_title > 1 THEN 'title' END],
       lambda x: x IS NOT NULL)) AS differing
FROM (SELECT id, count(*) AS versions,
             count(DISTINCT activedays) + max(CASE WHEN activedays IS NULL THEN 1 ELSE 0 END) AS n_activedays,
             count(DISTINCT applyurl) + max(CASE WHEN applyurl IS NULL THEN 1 ELSE 0 END) AS n_applyurl,
             count(DISTINCT benefits) + max(CASE WHEN benefits IS NULL THEN 1 ELSE 0 END) AS n_benefits,
             count(DISTINCT publicationdatetime) + max(CASE WHEN publicationdatetime IS NULL THEN 1 ELSE 0 END) AS n_publicationdatetime,
             count(DISTINCT status) + max(CASE WHEN status IS NULL THEN 1 ELSE 0 END) AS n_status,
             count(DISTINCT title) + max(CASE WHEN title IS NULL THEN 1 ELSE 0 END) AS n_title
      FROM dt_advert GROUP BY id HAVING count(*) > 1)
