-- Tasks to run again per calendar day of the scheduler log: not done, or downstream of a task that is not.
WITH cal AS (
  SELECT CAST(unnest(generate_series(min(logical_date), max(logical_date), INTERVAL 1 DAY)) AS DATE) AS logical_date
  FROM task_runs
), latest AS (
  SELECT logical_date, task_name, max(try_number) AS tries, arg_max(state, try_number) AS state
  FROM task_runs GROUP BY logical_date, task_name
), upstream(task_name, needs) AS (
  -- Each task with itself and every task it depends on, directly or through others.
  VALUES ('raw_write', 'raw_write'),
         ('raw_check', 'raw_check'), ('raw_check', 'raw_write'),
         ('silver_write', 'silver_write'), ('silver_write', 'raw_check'), ('silver_write', 'raw_write'),
         ('silver_check', 'silver_check'), ('silver_check', 'silver_write'), ('silver_check', 'raw_check'),
         ('silver_check', 'raw_write'),
         ('production_write', 'production_write'), ('production_write', 'silver_check'),
         ('production_write', 'silver_write'), ('production_write', 'raw_check'), ('production_write', 'raw_write'),
         ('production_check', 'production_check'), ('production_check', 'production_write'),
         ('production_check', 'silver_check'), ('production_check', 'silver_write'),
         ('production_check', 'raw_check'), ('production_check', 'raw_write'),
         ('mix_write', 'mix_write'), ('mix_write', 'silver_check'), ('mix_write', 'silver_write'),
         ('mix_write', 'raw_check'), ('mix_write', 'raw_write'),
         ('mix_check', 'mix_check'), ('mix_check', 'mix_write'), ('mix_check', 'silver_check'),
         ('mix_check', 'silver_write'), ('mix_check', 'raw_check'), ('mix_check', 'raw_write'),
         ('accuracy_write', 'accuracy_write'), ('accuracy_write', 'silver_check'), ('accuracy_write', 'silver_write'),
         ('accuracy_write', 'raw_check'), ('accuracy_write', 'raw_write'),
         ('accuracy_check', 'accuracy_check'), ('accuracy_check', 'accuracy_write'),
         ('accuracy_check', 'silver_check'), ('accuracy_check', 'silver_write'),
         ('accuracy_check', 'raw_check'), ('accuracy_check', 'raw_write')
), plan AS (
  SELECT cal.logical_date, u.task_name,
         bool_or(NOT coalesce(l.state = 'success', false)) AS planned
  FROM cal CROSS JOIN upstream u
  LEFT JOIN latest l ON l.logical_date = cal.logical_date AND l.task_name = u.needs
  GROUP BY cal.logical_date, u.task_name
)
SELECT p.logical_date, p.task_name, CAST(coalesce(l.tries, 0) + 1 AS INTEGER) AS try_number
FROM plan p LEFT JOIN latest l ON l.logical_date = p.logical_date AND l.task_name = p.task_name
WHERE p.planned
