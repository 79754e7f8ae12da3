-- The gated run's report for every date of the scheduler log's range that is not finished
-- (finished: all ten tasks have a successful try).
WITH cal AS (
  SELECT d.date FROM (
    SELECT CAST(unnest(generate_series(min(logical_date), max(logical_date), INTERVAL 1 DAY)) AS DATE) AS date
    FROM task_runs
  ) d
  WHERE d.date NOT IN (
    SELECT logical_date FROM task_runs WHERE state = 'success'
    GROUP BY logical_date HAVING count(DISTINCT task_name) = 10
  )
), raw AS (
  SELECT date, count(*) AS n FROM readings WHERE date IS NOT NULL GROUP BY date
), silver AS (
  -- Each day is cleansed on its own.
  SELECT * FROM (
    SELECT *, row_number() OVER (
             PARTITION BY date, datetime, country_code, production_type ORDER BY reading_id) AS rn
    FROM readings WHERE date IS NOT NULL
  ) ranked
  WHERE rn = 1 AND actual_load_mw > 0 AND forecast_load_mw > 0
), s AS (
  SELECT date, count(*) AS n FROM silver GROUP BY date
), areas_day AS (
  SELECT date, count(*) AS n FROM (SELECT DISTINCT date, country_code FROM silver) g GROUP BY date
), mix AS (
  SELECT date, country_code, production_type,
         sum(actual_load_mw) / sum(sum(actual_load_mw)) OVER (PARTITION BY date, country_code) AS share
  FROM silver GROUP BY date, country_code, production_type
), mix_day AS (
  SELECT date, count(*) AS n FROM mix GROUP BY date
), low AS (
  SELECT date, count(*) FILTER (WHERE t < 0.99) AS n
  FROM (SELECT date, country_code, sum(share) AS t FROM mix GROUP BY date, country_code) g GROUP BY date
), day AS (
  SELECT cal.date, coalesce(raw.n, 0) AS raw_rows, coalesce(s.n, 0) AS silver_rows,
         coalesce(areas_day.n, 0) AS areas, coalesce(mix_day.n, 0) AS mix_rows, coalesce(low.n, 0) AS low
  FROM cal LEFT JOIN raw USING (date) LEFT JOIN s USING (date) LEFT JOIN areas_day USING (date)
  LEFT JOIN mix_day USING (date) LEFT JOIN low USING (date)
), flags AS (
  SELECT *, raw_rows > 0 AS raw_ok, raw_rows > 0 AND silver_rows > 0 AS silver_ok FROM day
)
SELECT date, 'raw' AS table_name, CAST(raw_rows AS BIGINT) AS rows, raw_ok AS passed, false AS blocked FROM flags
UNION ALL
SELECT date, 'silver', CAST(CASE WHEN raw_ok THEN silver_rows ELSE 0 END AS BIGINT),
       raw_ok AND silver_rows > 0, NOT raw_ok FROM flags
UNION ALL
SELECT date, 'production', CAST(CASE WHEN silver_ok THEN areas ELSE 0 END AS BIGINT),
       silver_ok AND areas = 6, NOT silver_ok FROM flags
UNION ALL
SELECT date, 'mix', CAST(CASE WHEN silver_ok THEN mix_rows ELSE 0 END AS BIGINT),
       silver_ok AND mix_rows = 42 AND low = 0, NOT silver_ok FROM flags
UNION ALL
SELECT date, 'accuracy', CAST(CASE WHEN silver_ok THEN areas ELSE 0 END AS BIGINT),
       silver_ok AND areas = 6, NOT silver_ok FROM flags
