-- Largest hour-to-hour rise and fall per area, source and day.
SELECT c.date, c.country_code, c.production_type,
       CAST(count(c.actual_load_mw - p.actual_load_mw) AS INTEGER) AS ramps,
       max(c.actual_load_mw - p.actual_load_mw) AS max_up_mw,
       min(c.actual_load_mw - p.actual_load_mw) AS max_down_mw
FROM @silver@ c LEFT JOIN @silver@ p
  ON p.country_code IS NOT DISTINCT FROM c.country_code
 AND p.production_type IS NOT DISTINCT FROM c.production_type
 AND p.datetime = c.datetime - INTERVAL 1 HOUR
GROUP BY c.date, c.country_code, c.production_type
