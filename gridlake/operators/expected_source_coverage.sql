-- Per area and day: expected sources, how many reported, which are missing.
WITH b AS (SELECT min(date) AS lo, max(date) AS hi FROM readings WHERE date IS NOT NULL),
d AS (
  SELECT a.country_code, list_distinct(a.production_types) AS expected,
         CAST(unnest(generate_series(greatest(a.active_from, b.lo), b.hi, INTERVAL 1 DAY)) AS DATE) AS date
  FROM areas a, b WHERE greatest(a.active_from, b.lo) <= b.hi
), e AS (SELECT date, country_code, expected, unnest(expected) AS production_type FROM d),
p AS (SELECT DISTINCT date, country_code, production_type FROM @silver@ s)
SELECT e.date, e.country_code, CAST(len(any_value(e.expected)) AS INTEGER) AS expected_sources,
       CAST(count(p.production_type) AS INTEGER) AS reported_sources,
       coalesce(list_sort(list(e.production_type) FILTER (WHERE p.production_type IS NULL)), []) AS missing_sources
FROM e LEFT JOIN p ON p.date = e.date AND p.country_code = e.country_code AND p.production_type = e.production_type
GROUP BY e.date, e.country_code
