-- Longest run of consecutive days with positive mean published bias, per area.
WITH d AS (SELECT date, country_code, avg(bias) AS bias
           FROM (SELECT DISTINCT * FROM accuracy_daily WHERE date IS NOT NULL) x GROUP BY date, country_code),
codes AS (SELECT DISTINCT country_code FROM d),
pos AS (SELECT country_code, date,
               date - CAST(row_number() OVER (PARTITION BY country_code ORDER BY date) AS INTEGER) AS island
        FROM d WHERE bias > 0),
runs AS (SELECT country_code, count(*) AS n, min(date) AS s, max(date) AS e FROM pos GROUP BY country_code, island),
best AS (SELECT *, row_number() OVER (PARTITION BY country_code ORDER BY n DESC, s) AS rn FROM runs)
SELECT codes.country_code, CAST(coalesce(best.n, 0) AS INTEGER) AS longest_run, best.s AS run_start, best.e AS run_end
FROM codes LEFT JOIN best ON best.country_code IS NOT DISTINCT FROM codes.country_code AND best.rn = 1
