-- Whether the three published gold tables agree on each area-day's total production.
WITH p AS (SELECT date, country_code, sum(total_actual_mw) AS v FROM (SELECT DISTINCT * FROM production_daily) x GROUP BY ALL),
a AS (SELECT date, country_code, sum(total_actual_load_mw) AS v FROM (SELECT DISTINCT * FROM accuracy_daily) x GROUP BY ALL),
m AS (SELECT date, country_code, sum(total_per_type_mw) AS v FROM (SELECT DISTINCT * FROM mix_daily) x GROUP BY ALL),
k AS (SELECT date, country_code FROM p UNION SELECT date, country_code FROM a UNION SELECT date, country_code FROM m)
SELECT k.date, k.country_code, p.v AS production_total, a.v AS accuracy_total, m.v AS mix_total,
       coalesce(p.v IS NOT NULL AND a.v IS NOT NULL AND m.v IS NOT NULL
         AND greatest(p.v, a.v, m.v) - least(p.v, a.v, m.v) < CAST('infinity' AS DOUBLE)
         AND greatest(p.v, a.v, m.v) - least(p.v, a.v, m.v)
             <= 0.01 + 1e-9 * greatest(abs(p.v), abs(a.v), abs(m.v)), false) AS agree
FROM k
LEFT JOIN p ON p.date IS NOT DISTINCT FROM k.date AND p.country_code IS NOT DISTINCT FROM k.country_code
LEFT JOIN a ON a.date IS NOT DISTINCT FROM k.date AND a.country_code IS NOT DISTINCT FROM k.country_code
LEFT JOIN m ON m.date IS NOT DISTINCT FROM k.date AND m.country_code IS NOT DISTINCT FROM k.country_code
