-- Natural keys holding at least 1% of all raw rows, with their exact row counts and shares.
WITH n AS (SELECT count(*) AS total FROM readings),
k AS (SELECT datetime, country_code, production_type, count(*) AS approx_rows
      FROM readings GROUP BY datetime, country_code, production_type)
SELECT datetime, country_code, production_type, approx_rows, approx_rows / n.total AS share
FROM k, n WHERE approx_rows >= 0.01 * n.total
