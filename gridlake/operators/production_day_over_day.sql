-- Day-over-day change of each area's daily production against the previous calendar day.
WITH t AS (SELECT date, country_code, sum(actual_load_mw) AS total FROM @silver@ s GROUP BY date, country_code)
SELECT t.date, t.country_code, t.total, p.total AS previous_total,
       t.total - p.total AS change_mw,
       CASE WHEN p.total = 0 THEN NULL ELSE (t.total - p.total) / p.total * 100 END AS change_pct
FROM t LEFT JOIN t AS p
  ON p.country_code IS NOT DISTINCT FROM t.country_code AND p.date = t.date - 1
