-- Monthly production per area: total, days with data, mean daily total.
SELECT CAST(date_trunc('month', date) AS DATE) AS month, country_code,
       sum(actual_load_mw) AS total_actual_mw,
       CAST(count(DISTINCT date) AS INTEGER) AS days_reported,
       sum(actual_load_mw) / count(DISTINCT date) AS avg_daily_mw
FROM @silver@ s GROUP BY 1, 2
