-- Volume-weighted absolute percentage error per area and day.
SELECT date, country_code, sum(abs(actual_load_mw - forecast_load_mw)) AS abs_error_mw,
       sum(actual_load_mw) AS actual_mw,
       CASE WHEN sum(actual_load_mw) = 0 THEN NULL
            ELSE sum(abs(actual_load_mw - forecast_load_mw)) / sum(actual_load_mw) * 100 END AS wape
FROM @silver@ s GROUP BY date, country_code
