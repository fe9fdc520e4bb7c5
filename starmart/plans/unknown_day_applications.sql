-- with warehouse_tables
SELECT cause, count(*) AS fact_rows FROM (
    SELECT CASE WHEN f.applicationdate = 'no_data' THEN 'missing'
                WHEN NOT regexp_matches(f.applicationdate, '^\s*-?[0-9]+(\.[0-9]+)?\s*$') THEN 'not_numeric'
                WHEN e.d IS NULL THEN 'out_of_range'
                WHEN e.d < DATE '2000-01-01' THEN 'before_calendar'
                WHEN e.d > DATE '2031-01-01' THEN 'after_calendar' END AS cause
    FROM ft_applicants f LEFT JOIN epoch_days e ON e.t = f.applicationdate
    WHERE f.dateid = 0)
GROUP BY cause
