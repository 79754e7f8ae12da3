-- The hour with the highest load summed over sources, per area and day; earliest on ties.
WITH h AS (
  SELECT date, country_code, datetime, sum(actual_load_mw) AS load, count(*) AS n
  FROM @silver@ s GROUP BY date, country_code, datetime
), r AS (
  SELECT *, row_number() OVER (PARTITION BY date, country_code
                               ORDER BY isnan(load), load DESC, datetime) AS rn
  FROM h
)
SELECT date, country_code, datetime AS peak_datetime, load AS peak_mw,
       CAST(n AS INTEGER) AS sources_at_peak
FROM r WHERE rn = 1
