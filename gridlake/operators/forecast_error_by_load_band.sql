-- Forecast error per area and decile of hourly load.
WITH rows AS (
  SELECT * FROM @silver@ s WHERE datetime IS NOT NULL
), hours AS (
  SELECT country_code, datetime, sum(actual_load_mw) AS load_mw
  FROM rows GROUP BY ALL HAVING bool_and(isfinite(actual_load_mw) AND isfinite(forecast_load_mw))
), banded AS (
  SELECT *, CAST(1 + floor(10 * (row_number() OVER (PARTITION BY country_code ORDER BY round(load_mw, 2), datetime) - 1)
                           / count(*) OVER (PARTITION BY country_code)) AS INTEGER) AS load_band
  FROM hours
)
SELECT b.country_code, b.load_band, count(DISTINCT b.datetime) AS hours, min(load_mw) AS min_load_mw, max(load_mw) AS max_load_mw,
       avg(abs(actual_load_mw - forecast_load_mw)) AS mae, avg(actual_load_mw - forecast_load_mw) AS bias
FROM banded b JOIN rows r ON r.datetime = b.datetime AND r.country_code IS NOT DISTINCT FROM b.country_code
GROUP BY ALL
