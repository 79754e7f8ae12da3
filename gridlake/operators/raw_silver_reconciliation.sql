-- Per calendar day: raw rows, distinct keys, silver rows and the split of the drop.
WITH cal AS (
  SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
  FROM readings WHERE date IS NOT NULL
), r AS (
  SELECT date, count(*) AS raw_rows,
         count(DISTINCT (datetime, country_code, production_type)) AS distinct_keys
  FROM readings WHERE date IS NOT NULL GROUP BY date
), s AS (SELECT date, count(*) AS silver_rows FROM @silver@ x GROUP BY date)
SELECT cal.date, coalesce(raw_rows, 0) AS raw_rows, coalesce(distinct_keys, 0) AS distinct_keys,
       coalesce(silver_rows, 0) AS silver_rows,
       coalesce(raw_rows, 0) - coalesce(distinct_keys, 0) AS duplicate_rows,
       coalesce(distinct_keys, 0) - coalesce(silver_rows, 0) AS invalid_keys
FROM cal LEFT JOIN r USING (date) LEFT JOIN s USING (date)
