-- Mean hourly load per area, UTC month and UTC hour of day.
WITH h AS (SELECT country_code, date, datetime, sum(actual_load_mw) AS load
           FROM @silver@ s GROUP BY country_code, date, datetime)
SELECT country_code, CAST(date_trunc('month', date) AS DATE) AS month,
       CAST(hour(timezone('UTC', datetime)) AS INTEGER) AS hour_of_day,
       CAST(count(*) AS INTEGER) AS samples, avg(load) AS mean_mw
FROM h GROUP BY 1, 2, 3
