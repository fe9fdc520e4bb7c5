-- The five warehouse tables built from the postings, as DuckDB common table
-- expressions. Surrogate keys here are row numbers in an arbitrary order;
-- queries over these tables only use them as identities.
epoch_texts AS (
    SELECT DISTINCT t FROM (
        SELECT adverts.publicationDateTime AS t FROM postings
        UNION ALL
        SELECT unnest(applicants).applicationDate AS t FROM postings)
),
epoch_secs AS (
    SELECT t, CASE WHEN regexp_matches(t, '^\s*-?[0-9]+(\.[0-9]+)?\s*$')
                   THEN TRY_CAST(regexp_extract(t, '^\s*(-?[0-9]+)', 1) AS BIGINT) END AS secs
    FROM epoch_texts WHERE t IS NOT NULL
),
epoch_days AS (
    SELECT t, CASE WHEN secs BETWEEN -62135596800 AND 253402300799
                   THEN DATE '1970-01-01' + CAST(floor(secs / 86400.0) AS INTEGER) END AS d
    FROM epoch_secs
),
dt_date AS (
    SELECT CAST(d - DATE '2000-01-01' AS INTEGER) + 1 AS dateid, strftime(d, '%Y-%m-%d') AS day_date,
           CAST(day(d) AS INTEGER) AS day, CAST(month(d) AS INTEGER) AS month, CAST(year(d) AS INTEGER) AS year
    FROM (SELECT CAST(unnest(generate_series(TIMESTAMP '2000-01-01', TIMESTAMP '2031-01-01', INTERVAL 1 DAY)) AS DATE) AS d)
),
dt_date_advert AS (
    SELECT dateid AS dateadvertid, day_date, day, month, year FROM dt_date
),
company_filled AS (
    SELECT DISTINCT coalesce(company, 'no_data') AS company, coalesce(city, 'no_data') AS city,
           coalesce(sector, 'no_data') AS sector
    FROM postings
),
company_norm AS (
    SELECT *, lower(regexp_replace(company || city || sector, '[^A-Za-z0-9]+', '', 'g')) AS norm
    FROM company_filled
),
checksums AS (
    SELECT norm, xor(list_reduce(
             list_prepend(4294967295::BIGINT, flatten(list_transform(range(1, length(norm) + 1),
               lambda i: [ascii(norm[i])::BIGINT, 0, 0, 0, 0, 0, 0, 0]))),
             lambda c, b: xor(xor(c, b) >> 1, (xor(c, b) & 1) * 3988292384)),
           4294967295) AS crc
    FROM (SELECT DISTINCT norm FROM company_norm)
),
dt_company AS (
    SELECT CAST(row_number() OVER (ORDER BY c.company, c.city, c.sector) AS INTEGER) AS companyid,
           CAST(k.crc AS VARCHAR) AS firmidcrc32, c.city, c.company, c.sector, k.crc AS crc
    FROM company_norm c JOIN checksums k USING (norm)
),
advert_raw AS (
    SELECT DISTINCT adverts.publicationDateTime AS publicationdatetime, adverts.id AS id,
           adverts.activeDays AS activedays, adverts.applyUrl AS applyurl, adverts.status AS status,
           CASE WHEN benefits IS NULL THEN NULL
                ELSE array_to_string(list_filter(benefits, lambda x: x IS NOT NULL), '|') END AS benefits,
           title
    FROM postings WHERE adverts.id IS NOT NULL
),
dt_advert AS (
    SELECT CAST(row_number() OVER (ORDER BY a.id, a.publicationdatetime, a.activedays, a.applyurl,
                                   a.status, a.benefits, a.title) AS INTEGER) AS advertid,
           c.dateadvertid, coalesce(a.publicationdatetime, 'no_data') AS publicationdatetime, a.id,
           CAST(a.activedays AS VARCHAR) AS activedays, coalesce(a.applyurl, 'no_data') AS applyurl,
           coalesce(a.status, 'no_data') AS status, coalesce(a.benefits, 'no_data') AS benefits,
           coalesce(a.title, 'no_data') AS title
    FROM advert_raw a
    JOIN epoch_days e ON e.t = a.publicationdatetime
    JOIN dt_date_advert c ON c.day_date = strftime(e.d, '%Y-%m-%d')
),
staged_raw AS (
    SELECT coalesce(company, 'no_data') AS company, coalesce(city, 'no_data') AS city,
           coalesce(sector, 'no_data') AS sector, coalesce(adverts.id, 'no_data') AS advert_id,
           coalesce(id, 'no_data') AS postingid, unnest(applicants) AS a
    FROM postings
),
staged AS (
    SELECT k.crc AS firmidcrc32, s.company, s.city, s.sector, s.advert_id,
           coalesce(s.a.applicationDate, 'no_data') AS applicationdate,
           coalesce(strftime(e.d, '%Y-%m-%d'), 'no_data') AS application_day,
           coalesce(s.a.age, 0) AS age, s.postingid,
           coalesce(s.a.firstName, 'no_data') AS firstname, coalesce(s.a.lastName, 'no_data') AS lastname,
           coalesce(CASE WHEN s.a.skills IS NULL THEN NULL
                         ELSE array_to_string(list_filter(s.a.skills, lambda x: x IS NOT NULL), '|') END,
                    'no_data') AS skills
    FROM staged_raw s
    JOIN checksums k ON k.norm = lower(regexp_replace(s.company || s.city || s.sector, '[^A-Za-z0-9]+', '', 'g'))
    LEFT JOIN epoch_days e ON e.t = s.a.applicationDate
),
ft_applicants AS (
    SELECT CAST(row_number() OVER () AS INTEGER) AS applicantid, c.companyid, a.advertid,
           CAST(coalesce(d.dateid, 0) AS INTEGER) AS dateid, s.applicationdate, CAST(s.age AS INTEGER) AS age,
           s.postingid, s.firstname, s.lastname, s.skills
    FROM staged s
    JOIN dt_advert a ON a.id = s.advert_id
    JOIN dt_company c ON c.crc = s.firmidcrc32
    LEFT JOIN dt_date d ON d.day_date = s.application_day
)
