-- Synthetic hourly readings for every area's expected sources over the scheduler's run dates.
WITH b AS (SELECT min(logical_date) AS lo, max(logical_date) AS hi FROM task_runs),
s AS (SELECT country_code, unnest(list_distinct(production_types)) AS production_type FROM areas),
d AS (SELECT s.*, CAST(unnest(generate_series(b.lo, b.hi, INTERVAL 1 DAY)) AS DATE) AS date FROM s, b),
h AS (SELECT d.*, r.hour FROM d, range(0, 24) AS r(hour)),
u AS (
  SELECT *,
    CAST(('0x' || substr(md5('0|' || CAST(date AS VARCHAR) || '|' || CAST(hour AS VARCHAR) || '|' || country_code
                             || '|' || production_type || '|actual'), 1, 8)) AS BIGINT) / 4294967296.0 AS ua,
    CAST(('0x' || substr(md5('0|' || CAST(date AS VARCHAR) || '|' || CAST(hour AS VARCHAR) || '|' || country_code
                             || '|' || production_type || '|forecast'), 1, 8)) AS BIGINT) / 4294967296.0 AS uf
  FROM h
)
SELECT 500.0 + 7500.0 * ua AS actual_load_mw, country_code,
       timezone('UTC', CAST(date AS TIMESTAMP) + to_hours(hour)) AS datetime,
       (500.0 + 7500.0 * ua) * (0.95 + 0.1 * uf) AS forecast_load_mw, production_type, date
FROM u
