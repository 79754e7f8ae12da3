-- The default dashboard summary: per area and month, published production and forecast quality with silver readings.
WITH prod AS (
  SELECT CAST(date_trunc('month', date) AS DATE) AS month, country_code, count(DISTINCT date) AS days,
         sum(total_actual_mw) AS production_mw
  FROM (SELECT DISTINCT * FROM production_daily) x GROUP BY 1, 2
), acc AS (
  SELECT CAST(date_trunc('month', date) AS DATE) AS month, country_code, avg(mape) AS mean_mape,
         avg(bias) AS mean_bias
  FROM (SELECT DISTINCT * FROM accuracy_daily) x GROUP BY 1, 2
), sil AS (
  SELECT CAST(date_trunc('month', date) AS DATE) AS month, country_code, count(*) AS readings
  FROM @silver@ s GROUP BY 1, 2
)
SELECT coalesce(p.month, a.month, s.month) AS month,
       coalesce(p.country_code, a.country_code, s.country_code) AS country_code,
       p.days, p.production_mw, a.mean_mape, a.mean_bias, s.readings
FROM prod p
FULL OUTER JOIN acc a ON a.month = p.month AND a.country_code IS NOT DISTINCT FROM p.country_code
FULL OUTER JOIN sil s ON s.month = coalesce(p.month, a.month)
                     AND s.country_code IS NOT DISTINCT FROM coalesce(p.country_code, a.country_code)
