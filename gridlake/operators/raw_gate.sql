-- One non_empty check per calendar day of the raw layer.
WITH cal AS (
  SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
  FROM readings WHERE date IS NOT NULL
), n AS (SELECT date, count(*) AS c FROM readings WHERE date IS NOT NULL GROUP BY date)
SELECT cal.date, 'raw' AS table_name, 'non_empty' AS check_name,
       CAST(coalesce(n.c, 0) AS BIGINT) AS observed, coalesce(n.c, 0) > 0 AS passed
FROM cal LEFT JOIN n USING (date)
