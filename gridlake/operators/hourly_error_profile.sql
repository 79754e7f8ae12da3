-- Forecast error by UTC hour of day per area.
SELECT country_code, CAST(hour(timezone('UTC', datetime)) AS INTEGER) AS hour_of_day,
       count(*) AS readings,
       avg(abs(actual_load_mw - forecast_load_mw)) AS mae,
       avg(actual_load_mw - forecast_load_mw) AS bias
FROM @silver@ s GROUP BY 1, 2
