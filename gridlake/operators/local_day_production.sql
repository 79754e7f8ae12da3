-- Daily production per area by the area's local calendar day.
SELECT CAST(timezone(a.time_zone, s.datetime) AS DATE) AS local_date, s.country_code, a.time_zone,
       sum(s.actual_load_mw) AS total_actual_mw, CAST(count(DISTINCT s.datetime) AS INTEGER) AS hours
FROM @silver@ s JOIN areas a ON a.country_code = s.country_code
WHERE a.time_zone IS NOT NULL
GROUP BY 1, 2, 3
