-- with warehouse_tables
SELECT company, early, late FROM (
    SELECT c.company,
           count(*) FILTER (WHERE CAST(d.day_date AS DATE) < CAST(p.day_date AS DATE)) AS early,
           count(*) FILTER (WHERE a.activedays IS NOT NULL
                            AND CAST(d.day_date AS DATE) > CAST(p.day_date AS DATE) + CAST(a.activedays AS INTEGER)) AS late
    FROM ft_applicants f JOIN dt_company c USING (companyid) JOIN dt_advert a USING (advertid)
         JOIN dt_date d ON d.dateid = f.dateid JOIN dt_date_advert p ON p.dateadvertid = a.dateadvertid
    WHERE f.dateid <> 0
    GROUP BY c.company)
WHERE early + late > 0
