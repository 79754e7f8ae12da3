-- Per reading date, rows loaded two or more days after it.
WITH l AS (SELECT date, load_id, CAST(timezone('UTC', ingested_at) AS DATE) - date AS lag
           FROM readings WHERE date IS NOT NULL)
SELECT date, count(*) AS late_rows, count(DISTINCT load_id) AS late_loads, CAST(max(lag) AS INTEGER) AS max_lag_days
FROM l WHERE lag >= 2 GROUP BY date
