-- Silver rows over the readings that arrived within 72 hours of their hour.
SELECT actual_load_mw, country_code, datetime, forecast_load_mw, production_type, date
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY datetime, country_code, production_type ORDER BY reading_id) AS rn
  FROM readings
  WHERE date IS NOT NULL AND ingested_at <= datetime + INTERVAL 72 HOUR
) ranked
WHERE rn = 1 AND actual_load_mw > 0 AND forecast_load_mw > 0
