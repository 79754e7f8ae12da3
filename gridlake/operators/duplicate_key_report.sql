-- Raw natural keys with more than one row, and how they repeat.
SELECT datetime, country_code, production_type, count(*) AS rows,
       count(DISTINCT reading_id) AS distinct_ids, count(DISTINCT load_id) AS distinct_loads
FROM readings GROUP BY datetime, country_code, production_type HAVING count(*) > 1
