-- Production by area and source, by area, by source and overall.
SELECT CASE grouping(country_code, production_type)
         WHEN 0 THEN 'area_source' WHEN 1 THEN 'area' WHEN 2 THEN 'source' ELSE 'all' END AS level,
       country_code, production_type, sum(actual_load_mw) AS total_actual_mw, count(*) AS readings
FROM @silver@ s
GROUP BY GROUPING SETS ((country_code, production_type), (country_code), (production_type), ())
