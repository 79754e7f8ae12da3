-- Raw rows the cleanse drops, with the reason, in the order no_date, duplicate, invalid_actual, invalid_forecast.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY datetime, country_code, production_type ORDER BY reading_id) AS rn
  FROM readings WHERE date IS NOT NULL
)
SELECT reading_id, load_id, datetime, country_code, production_type, actual_load_mw, forecast_load_mw, date,
       'no_date' AS reason
FROM readings WHERE date IS NULL
UNION ALL
SELECT reading_id, load_id, datetime, country_code, production_type, actual_load_mw, forecast_load_mw, date,
       CASE WHEN rn > 1 THEN 'duplicate'
            WHEN NOT coalesce(actual_load_mw > 0, false) THEN 'invalid_actual'
            ELSE 'invalid_forecast' END
FROM ranked
WHERE rn > 1 OR NOT coalesce(actual_load_mw > 0 AND forecast_load_mw > 0, false)
