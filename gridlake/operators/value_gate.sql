-- Area-days whose readings lie far out of line with the same hours of the four weeks before.
WITH s AS (
  SELECT date, country_code, actual_load_mw AS a, isfinite(actual_load_mw) AS fine,
    count(*) FILTER (isfinite(actual_load_mw)) OVER w AS n,
    list(actual_load_mw) FILTER (isfinite(actual_load_mw)) OVER w AS past
  FROM @silver@ r WHERE datetime IS NOT NULL
  WINDOW w AS (PARTITION BY country_code, production_type, hour(datetime) ORDER BY date
               RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
), m AS (SELECT *, list_aggregate(past, 'median') AS m, list_aggregate(past, 'mad') AS d FROM s),
p AS (SELECT date, country_code, CASE WHEN n >= 7 AND d > 0 THEN CASE WHEN fine THEN abs(a - m) / d ELSE 'inf'::DOUBLE END END AS score FROM m),
g AS (SELECT date, country_code, list_sort(list(score) FILTER (score IS NOT NULL)) AS l FROM p GROUP BY ALL),
r AS (SELECT date, country_code, coalesce(len(l), 0) AS scored, (l[(len(l) + 1) // 2] + l[len(l) // 2 + 1]) / 2 AS deviation FROM g)
SELECT date, country_code, scored, deviation, coalesce(deviation <= 6, true) AS passed FROM r
