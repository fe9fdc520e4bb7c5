SELECT id AS postingid, adverts.id AS advert_id, CAST(pos AS INTEGER) AS position, a.age AS age,
       a.applicationDate AS application_text, a.firstName AS first_name, a.lastName AS last_name, a.skills AS skills
FROM (SELECT id, adverts, unnest(applicants) AS a, unnest(range(1, len(applicants) + 1)) AS pos FROM postings)
