SELECT lower(regexp_replace(regexp_replace(title, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS normalized_title,
       list_sort(list_distinct(list(title))) AS variants, count(*) AS postings
FROM postings WHERE title IS NOT NULL
GROUP BY 1
