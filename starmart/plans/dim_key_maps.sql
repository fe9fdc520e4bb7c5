SELECT 'company' AS dimension, CAST(companyid AS BIGINT) AS surrogate, firmidcrc32 AS natural FROM loaded_companies
UNION ALL
SELECT 'advert', CAST(advertid AS BIGINT), id FROM loaded_adverts
