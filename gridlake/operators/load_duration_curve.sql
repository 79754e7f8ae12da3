-- Hourly loads per area ranked highest first, with exceedance fraction.
WITH h AS (SELECT country_code, datetime, sum(actual_load_mw) AS load_mw FROM @silver@ s GROUP BY country_code, datetime)
SELECT country_code, datetime, load_mw,
       row_number() OVER (PARTITION BY country_code ORDER BY load_mw DESC, datetime) AS rank,
       row_number() OVER (PARTITION BY country_code ORDER BY load_mw DESC, datetime)
         / count(*) OVER (PARTITION BY country_code) AS exceedance
FROM h
