-- Mean over peak hourly load per area and day.
WITH h AS (SELECT date, country_code, datetime, sum(actual_load_mw) AS load
           FROM @silver@ s GROUP BY date, country_code, datetime)
SELECT date, country_code, CAST(count(*) AS INTEGER) AS hours, avg(load) AS mean_mw, max(load) AS peak_mw,
       CASE WHEN max(load) = 0 THEN NULL ELSE avg(load) / max(load) END AS load_factor
FROM h GROUP BY date, country_code
