-- Non-empty, exactly 42 rows, and no area whose shares sum below 0.99, per calendar day of mix_daily.
WITH cal AS (
  SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
  FROM mix_daily WHERE date IS NOT NULL
), n AS (SELECT date, count(*) AS c FROM mix_daily WHERE date IS NOT NULL GROUP BY date),
sums AS (
  SELECT date, count(*) FILTER (WHERE s < 0.99) AS low
  FROM (SELECT date, country_code, sum(pct_of_total) AS s FROM mix_daily
        WHERE date IS NOT NULL GROUP BY date, country_code) g
  GROUP BY date
)
SELECT cal.date, 'mix' AS table_name, 'non_empty' AS check_name,
       CAST(coalesce(n.c, 0) AS BIGINT) AS observed, coalesce(n.c, 0) > 0 AS passed
FROM cal LEFT JOIN n USING (date)
UNION ALL
SELECT cal.date, 'mix', 'row_count', CAST(coalesce(n.c, 0) AS BIGINT), coalesce(n.c, 0) = 42
FROM cal LEFT JOIN n USING (date)
UNION ALL
SELECT cal.date, 'mix', 'share_sum', CAST(coalesce(sums.low, 0) AS BIGINT), coalesce(sums.low, 0) = 0
FROM cal LEFT JOIN sums USING (date)
