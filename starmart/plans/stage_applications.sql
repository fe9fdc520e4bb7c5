-- with warehouse_tables
SELECT firmidcrc32, company, city, sector, advert_id, applicationdate, application_day, age, postingid,
       firstname, lastname, skills
FROM staged
