-- Daily total, largest and smallest single reading per area, rounded half away from zero.
SELECT date, country_code,
  coalesce(CAST(round(TRY_CAST(t AS DECIMAL(28, 9)), 2) AS DOUBLE), round(t, 2)) AS total_actual_mw,
  coalesce(CAST(round(TRY_CAST(hi AS DECIMAL(28, 9)), 2) AS DOUBLE), round(hi, 2)) AS max_actual_mw,
  coalesce(CAST(round(TRY_CAST(lo AS DECIMAL(28, 9)), 2) AS DOUBLE), round(lo, 2)) AS min_actual_mw
FROM (
  SELECT date, country_code, sum(actual_load_mw) AS t, max(actual_load_mw) AS hi, min(actual_load_mw) AS lo
  FROM @silver@ s GROUP BY date, country_code
) g
