-- Per calendar day of the scheduler log: tasks succeeded, failed and running tries.
WITH cal AS (
  SELECT CAST(unnest(generate_series(min(logical_date), max(logical_date), INTERVAL 1 DAY)) AS DATE) AS logical_date
  FROM task_runs
), d AS (
  SELECT logical_date, count(DISTINCT task_name) FILTER (WHERE state = 'success') AS ok,
         count(*) FILTER (WHERE state = 'failed') AS failed, count(*) FILTER (WHERE state = 'running') AS running
  FROM task_runs GROUP BY logical_date
)
SELECT cal.logical_date, CAST(coalesce(ok, 0) AS INTEGER) AS tasks_succeeded,
       CAST(coalesce(failed, 0) AS INTEGER) AS failed_tries, CAST(coalesce(running, 0) AS INTEGER) AS running_tries,
       coalesce(ok, 0) = 10 AS finished
FROM cal LEFT JOIN d USING (logical_date)
