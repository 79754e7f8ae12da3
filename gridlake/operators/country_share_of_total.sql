-- Each area's share of all areas' production on the same day.
WITH t AS (SELECT date, country_code, sum(actual_load_mw) AS area_total FROM @silver@ s GROUP BY date, country_code)
SELECT date, country_code, area_total, sum(area_total) OVER (PARTITION BY date) AS day_total,
       CASE WHEN sum(area_total) OVER (PARTITION BY date) = 0 THEN NULL
            ELSE area_total / sum(area_total) OVER (PARTITION BY date) END AS share
FROM t
