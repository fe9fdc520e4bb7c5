WITH texts AS (
    SELECT DISTINCT t FROM (
        SELECT adverts.publicationDateTime AS t FROM postings
        UNION ALL
        SELECT a.applicationDate FROM (SELECT unnest(applicants) AS a FROM postings) WHERE a IS NOT NULL)
), secs AS (
    SELECT t, CASE WHEN regexp_matches(t, '^\s*-?[0-9]+(\.[0-9]+)?\s*$')
                   THEN TRY_CAST(regexp_extract(t, '^\s*(-?[0-9]+)', 1) AS BIGINT) END AS s
    FROM texts
), days AS (
    SELECT t, CASE WHEN s BETWEEN -62135596800 AND 253402300799
                   THEN DATE '1970-01-01' + CAST(floor(s / 86400.0) AS INTEGER) END AS d
    FROM secs
)
SELECT t AS epoch_text, strftime(d, '%Y-%m-%d') AS day,
       coalesce(d BETWEEN DATE '2000-01-01' AND DATE '2031-01-01', false) AS in_calendar
FROM days
