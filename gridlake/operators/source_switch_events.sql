-- Hours whose leading source differs from that of the area's hour before.
WITH leaders AS (
  SELECT country_code, date_trunc('hour', datetime) AS hour, production_type AS leader
  FROM @silver@ s WHERE datetime IS NOT NULL AND NOT isnan(actual_load_mw)
  QUALIFY row_number() OVER (PARTITION BY country_code, date_trunc('hour', datetime)
                             ORDER BY actual_load_mw DESC, production_type NULLS LAST) = 1
), steps AS (
  SELECT *, lag(leader) OVER area AS earlier, row_number() OVER area AS n
  FROM leaders WINDOW area AS (PARTITION BY country_code ORDER BY hour)
)
SELECT CAST(hour AS DATE) AS date, country_code, hour AS datetime, earlier AS from_source, leader AS to_source
FROM steps WHERE n > 1 AND earlier IS DISTINCT FROM leader
