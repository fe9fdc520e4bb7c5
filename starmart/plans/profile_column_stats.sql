WITH top AS (
    SELECT unnest([
        {'field': 'id', 'value': id, 'is_text': true},
        {'field': 'company', 'value': company, 'is_text': true},
        {'field': 'city', 'value': city, 'is_text': true},
        {'field': 'sector', 'value': sector, 'is_text': true},
        {'field': 'title', 'value': title, 'is_text': true},
        {'field': 'adverts.activeDays', 'value': CAST(adverts.activeDays AS VARCHAR), 'is_text': false},
        {'field': 'adverts.applyUrl', 'value': adverts.applyUrl, 'is_text': true},
        {'field': 'adverts.id', 'value': adverts.id, 'is_text': true},
        {'field': 'adverts.publicationDateTime', 'value': adverts.publicationDateTime, 'is_text': true},
        {'field': 'adverts.status', 'value': adverts.status, 'is_text': true}]) AS e
    FROM postings
), apps AS (
    SELECT unnest([
        {'field': 'applicants.age', 'value': CAST(a.age AS VARCHAR), 'is_text': false},
        {'field': 'applicants.applicationDate', 'value': a.applicationDate, 'is_text': true},
        {'field': 'applicants.firstName', 'value': a.firstName, 'is_text': true},
        {'field': 'applicants.lastName', 'value': a.lastName, 'is_text': true}]) AS e
    FROM (SELECT unnest(applicants) AS a FROM postings)
), long AS (
    SELECT e.field AS field, e.value AS value, e.is_text AS is_text FROM top
    UNION ALL
    SELECT e.field, e.value, e.is_text FROM apps
)
SELECT field, count(*) AS "values", count(*) FILTER (WHERE value IS NULL) AS nulls,
       count(DISTINCT value) AS distinct_values,
       CAST(min(CASE WHEN is_text THEN length(value) END) AS INTEGER) AS min_length,
       CAST(max(CASE WHEN is_text THEN length(value) END) AS INTEGER) AS max_length
FROM long GROUP BY field
