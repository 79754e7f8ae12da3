-- Published daily production against production recomputed from the current raw readings.
WITH c AS (
  SELECT date, country_code,
         coalesce(CAST(round(TRY_CAST(sum(actual_load_mw) AS DECIMAL(28, 9)), 2) AS DOUBLE),
                  round(sum(actual_load_mw), 2)) AS v
  FROM @silver@ s GROUP BY date, country_code
), st AS (SELECT date, country_code, sum(total_actual_mw) AS v FROM (SELECT DISTINCT * FROM production_daily) x GROUP BY ALL),
k AS (SELECT date, country_code FROM c UNION SELECT date, country_code FROM st)
SELECT k.date, k.country_code, st.v AS stored_total, c.v AS computed_total,
       CASE WHEN st.v IS NULL THEN 'missing_gold' WHEN c.v IS NULL THEN 'extra_gold'
            WHEN abs(st.v - c.v) < CAST('infinity' AS DOUBLE) AND abs(st.v - c.v) <= 0.01 + 1e-9 * greatest(abs(st.v), abs(c.v)) THEN 'match'
            ELSE 'differs' END AS status
FROM k
LEFT JOIN c ON c.date IS NOT DISTINCT FROM k.date AND c.country_code IS NOT DISTINCT FROM k.country_code
LEFT JOIN st ON st.date IS NOT DISTINCT FROM k.date AND st.country_code IS NOT DISTINCT FROM k.country_code
