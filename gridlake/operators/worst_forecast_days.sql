-- The ten area-days with the highest published MAPE.
WITH d AS (SELECT DISTINCT * FROM accuracy_daily),
p AS (SELECT date, country_code, max(mape) AS mape FROM d WHERE mape IS NOT NULL GROUP BY date, country_code),
r AS (SELECT CAST(row_number() OVER (ORDER BY mape DESC, date, country_code NULLS LAST) AS INTEGER) AS rank,
             date, country_code, mape FROM p)
SELECT rank, date, country_code, mape FROM r WHERE rank <= 10
