-- The lowest reading_id row of every natural key among dated raw readings, valid or not.
SELECT reading_id, actual_load_mw, country_code, datetime, forecast_load_mw, production_type, date
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY datetime, country_code, production_type ORDER BY reading_id) AS rn
  FROM readings WHERE date IS NOT NULL
) ranked
WHERE rn = 1
