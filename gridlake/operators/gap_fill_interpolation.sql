-- Linearly interpolated rows for gaps of at most six hours in each hourly series.
WITH h AS (
  SELECT country_code, production_type, datetime, actual_load_mw, forecast_load_mw,
         lead(datetime) OVER w AS t1, lead(actual_load_mw) OVER w AS a1, lead(forecast_load_mw) OVER w AS f1
  FROM @silver@ s
  WHERE epoch_us(datetime) % 3600000000 = 0
  WINDOW w AS (PARTITION BY country_code, production_type ORDER BY datetime)
), g AS (
  SELECT *, CAST((epoch_us(t1) - epoch_us(datetime)) / 3600000000 AS BIGINT) AS span
  FROM h WHERE t1 IS NOT NULL
)
SELECT datetime + to_hours(k) AS datetime, country_code, production_type,
       actual_load_mw + (a1 - actual_load_mw) * k / span AS actual_load_mw,
       forecast_load_mw + (f1 - forecast_load_mw) * k / span AS forecast_load_mw,
       CAST(timezone('UTC', datetime + to_hours(k)) AS DATE) AS date
FROM g, range(1, span) AS r(k)
WHERE span > 1 AND span <= 7
