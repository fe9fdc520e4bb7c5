WITH t AS (
    SELECT DISTINCT company, city, sector FROM postings
), n AS (
    SELECT *, lower(regexp_replace(coalesce(company, 'no_data') || coalesce(city, 'no_data') || coalesce(sector, 'no_data'),
                                   '[^A-Za-z0-9]+', '', 'g')) AS normalized
    FROM t
), k AS (
    SELECT normalized, xor(list_reduce(
             list_prepend(4294967295::BIGINT, flatten(list_transform(range(1, length(normalized) + 1),
               lambda i: [ascii(normalized[i])::BIGINT, 0, 0, 0, 0, 0, 0, 0]))),
             lambda c, b: xor(xor(c, b) >> 1, (xor(c, b) & 1) * 3988292384)),
           4294967295) AS firmidcrc32
    FROM (SELECT DISTINCT normalized FROM n)
)
SELECT company, city, sector, normalized, firmidcrc32 FROM n JOIN k USING (normalized)
