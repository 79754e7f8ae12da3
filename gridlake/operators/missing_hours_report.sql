-- Expected hours of each area's expected sources with no silver reading of exactly that key.
WITH b AS (SELECT min(date) AS lo, max(date) AS hi FROM readings WHERE date IS NOT NULL),
d AS (
  SELECT a.country_code, a.production_types,
         CAST(unnest(generate_series(greatest(a.active_from, b.lo), b.hi, INTERVAL 1 DAY)) AS DATE) AS date
  FROM areas a, b WHERE greatest(a.active_from, b.lo) <= b.hi
), g AS (
  SELECT date, country_code, unnest(list_distinct(production_types)) AS production_type FROM d
), grid AS (
  SELECT date, timezone('UTC', CAST(date AS TIMESTAMP) + to_hours(h)) AS datetime, country_code, production_type
  FROM g, range(0, 24) AS r(h)
)
SELECT grid.date, grid.datetime, grid.country_code, grid.production_type
FROM grid ANTI JOIN @silver@ s
  ON s.datetime = grid.datetime AND s.country_code = grid.country_code AND s.production_type = grid.production_type
