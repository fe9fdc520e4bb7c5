-- with warehouse_tables
, per_day AS (
    SELECT dateid, count(*) AS applications FROM ft_applicants WHERE dateid <> 0 GROUP BY dateid
), span AS (SELECT min(dateid) AS lo, max(dateid) AS hi FROM per_day)
SELECT d.day_date, coalesce(p.applications, 0) AS applications,
       coalesce((SELECT sum(q.applications) FROM per_day q WHERE q.dateid BETWEEN d.dateid - 6 AND d.dateid), 0) / 7.0 AS avg_7d
FROM dt_date d JOIN span ON d.dateid BETWEEN span.lo AND span.hi
LEFT JOIN per_day p ON p.dateid = d.dateid
