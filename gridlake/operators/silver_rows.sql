-- Silver rows: lowest reading_id per natural key, kept when both measures are positive.
SELECT actual_load_mw, country_code, datetime, forecast_load_mw, production_type, date
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY datetime, country_code, production_type ORDER BY reading_id) AS rn
  FROM readings
  WHERE date IS NOT NULL
) ranked
WHERE rn = 1 AND actual_load_mw > 0 AND forecast_load_mw > 0
