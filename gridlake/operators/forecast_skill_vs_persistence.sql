-- Forecast error against same-hour-yesterday per area and day, as a skill score.
SELECT c.date, c.country_code, count(*) AS rows_compared,
       avg(abs(c.actual_load_mw - c.forecast_load_mw)) AS forecast_mae,
       avg(abs(c.actual_load_mw - p.actual_load_mw)) AS persistence_mae,
       CASE WHEN avg(abs(c.actual_load_mw - p.actual_load_mw)) = 0 THEN NULL
            ELSE 1 - avg(abs(c.actual_load_mw - c.forecast_load_mw)) / avg(abs(c.actual_load_mw - p.actual_load_mw)) END AS skill
FROM @silver@ c JOIN @silver@ p
  ON p.country_code IS NOT DISTINCT FROM c.country_code
 AND p.production_type IS NOT DISTINCT FROM c.production_type
 AND p.datetime = c.datetime - INTERVAL 24 HOUR
GROUP BY c.date, c.country_code
