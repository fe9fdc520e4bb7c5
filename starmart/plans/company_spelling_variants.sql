SELECT normalized_name, spellings, postings FROM (
    SELECT lower(regexp_replace(company, '[^A-Za-z0-9]+', '', 'g')) AS normalized_name,
           list_sort(list_distinct(list(company))) AS spellings, count(*) AS postings
    FROM postings WHERE company IS NOT NULL
    GROUP BY 1)
WHERE len(spellings) >= 2
