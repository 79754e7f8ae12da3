-- Per landing-feed batch: records, unparseable timestamps, bad measures, unknown areas, late arrivals.
WITH p AS (
  SELECT *, regexp_extract(datetime,
           '^\s*(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?\s*$',
           ['y', 'mo', 'd', 'h', 'mi', 's', 'f', 'z']) AS g
  FROM reading_feed
), t AS (
  SELECT *, CASE WHEN g.y <> '' AND TRY_CAST(g.s AS INTEGER) < 60 THEN
      try_strptime(g.y || '-' || g.mo || '-' || g.d || ' ' || g.h || ':' || g.mi || ':' || g.s, '%Y-%m-%d %H:%M:%S')
      + to_microseconds(CAST(floor(coalesce(TRY_CAST('0' || substr(g.f, 1, 7) AS DOUBLE), 0) * 1e6 + 0.5) AS BIGINT))
      - to_minutes(CASE WHEN g.z IN ('', 'Z') THEN 0
                        ELSE (CASE WHEN substr(g.z, 1, 1) = '-' THEN -1 ELSE 1 END)
                             * (TRY_CAST(substr(g.z, 2, 2) AS INTEGER) * 60 + TRY_CAST(substr(g.z, 5, 2) AS INTEGER)) END)
    END AS ts
  FROM p
)
SELECT batch_id, count(*) AS records,
       count(*) FILTER (WHERE ts IS NULL) AS bad_datetime,
       count(*) FILTER (WHERE NOT coalesce(actual_load_mw > 0 AND forecast_load_mw > 0, false)) AS bad_measure,
       count(*) FILTER (WHERE country_code IS NULL OR country_code NOT IN (SELECT country_code FROM areas WHERE country_code IS NOT NULL)) AS unknown_area,
       count(*) FILTER (WHERE ts IS NOT NULL
                        AND timezone('UTC', received_at) > date_trunc('hour', ts) + INTERVAL 49 HOUR) AS late,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM t GROUP BY batch_id
