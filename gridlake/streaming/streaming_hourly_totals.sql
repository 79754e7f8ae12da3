-- Hourly production per area, each reading_id counted once, from rows that arrived within 72 hours after the hour.
WITH c AS (
  SELECT DISTINCT reading_id, country_code, actual_load_mw,
         timezone('UTC', date_trunc('hour', timezone('UTC', datetime))) AS window_start
  FROM readings
  WHERE datetime IS NOT NULL AND actual_load_mw > 0
    AND ingested_at <= timezone('UTC', date_trunc('hour', timezone('UTC', datetime))) + INTERVAL 73 HOUR
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, country_code,
       count(*) AS readings, sum(actual_load_mw) AS total_actual_mw
FROM c GROUP BY window_start, country_code
