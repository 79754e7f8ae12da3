-- Daily forecast totals and errors per area; errors rounded half away from zero.
SELECT date, country_code, total_actual_load_mw, total_forecast_load_mw,
  coalesce(CAST(round(TRY_CAST(mae AS DECIMAL(28, 9)), 2) AS DOUBLE), round(mae, 2)) AS mae,
  coalesce(CAST(round(TRY_CAST(mape AS DECIMAL(28, 9)), 2) AS DOUBLE), round(mape, 2)) AS mape,
  coalesce(CAST(round(TRY_CAST(bias AS DECIMAL(28, 9)), 2) AS DOUBLE), round(bias, 2)) AS bias
FROM (
  SELECT date, country_code,
    sum(actual_load_mw) AS total_actual_load_mw,
    sum(forecast_load_mw) AS total_forecast_load_mw,
    avg(abs(actual_load_mw - forecast_load_mw)) AS mae,
    avg(abs(actual_load_mw - forecast_load_mw) / actual_load_mw * 100) AS mape,
    avg(actual_load_mw - forecast_load_mw) AS bias
  FROM @silver@ s GROUP BY date, country_code
) g
