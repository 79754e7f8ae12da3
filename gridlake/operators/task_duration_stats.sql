-- Per task: tries, failures, finished tries and their durations in seconds.
WITH t AS (
  SELECT task_name, state, start_ts IS NOT NULL AND end_ts IS NOT NULL AS done,
         CASE WHEN start_ts IS NOT NULL AND end_ts IS NOT NULL
              THEN (epoch_us(end_ts) - epoch_us(start_ts)) / 1e6 END AS s
  FROM task_runs
)
SELECT task_name, count(*) AS tries, count(*) FILTER (WHERE state = 'failed') AS failed,
       count(*) FILTER (WHERE done) AS finished, avg(s) AS mean_seconds,
       quantile_disc(s, 0.5) AS median_seconds, max(s) AS max_seconds
FROM t GROUP BY task_name
