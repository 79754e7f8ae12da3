-- Versions of each natural key in order of arrival.
WITH arrivals AS (
  SELECT * FROM readings WHERE date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY datetime, country_code, production_type, ingested_at ORDER BY reading_id DESC) = 1
), changes AS (
  SELECT * FROM arrivals
  WINDOW key AS (PARTITION BY datetime, country_code, production_type ORDER BY ingested_at)
  QUALIFY row_number() OVER key = 1 OR lag(actual_load_mw) OVER key IS DISTINCT FROM actual_load_mw
       OR lag(forecast_load_mw) OVER key IS DISTINCT FROM forecast_load_mw
)
SELECT datetime, country_code, production_type, row_number() OVER key AS version, actual_load_mw, forecast_load_mw,
       ingested_at AS valid_from, lead(ingested_at) OVER key AS valid_to
FROM changes WINDOW key AS (PARTITION BY datetime, country_code, production_type ORDER BY ingested_at)
