-- Non-empty and exactly six distinct area codes (NULL counts as one) per calendar day of accuracy_daily.
WITH cal AS (
  SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
  FROM accuracy_daily WHERE date IS NOT NULL
), n AS (
  SELECT date, count(*) AS c,
         count(DISTINCT country_code) + max(CASE WHEN country_code IS NULL THEN 1 ELSE 0 END) AS areas
  FROM accuracy_daily WHERE date IS NOT NULL GROUP BY date
)
SELECT cal.date, 'accuracy' AS table_name, 'non_empty' AS check_name,
       CAST(coalesce(n.c, 0) AS BIGINT) AS observed, coalesce(n.c, 0) > 0 AS passed
FROM cal LEFT JOIN n USING (date)
UNION ALL
SELECT cal.date, 'accuracy', 'country_coverage', CAST(coalesce(n.areas, 0) AS BIGINT), coalesce(n.areas, 0) = 6
FROM cal LEFT JOIN n USING (date)
