-- Seven-calendar-day rolling mean of daily published MAPE per area.
WITH d AS (SELECT DISTINCT * FROM accuracy_daily WHERE date IS NOT NULL),
p AS (SELECT date, country_code, avg(mape) AS mape FROM d GROUP BY date, country_code)
SELECT date, country_code, mape,
       avg(mape) OVER w AS mape_7d,
       CAST(count(mape) OVER w AS INTEGER) AS days_in_window
FROM p
WINDOW w AS (PARTITION BY country_code ORDER BY date
             RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
