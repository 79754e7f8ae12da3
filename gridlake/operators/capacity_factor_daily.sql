-- Daily production per area and source over 24 hours of the capacity in force.
WITH days AS (
  SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM readings
), in_force AS (
  SELECT d.date, c.country_code, c.production_type, c.capacity_mw
  FROM days d JOIN installed_capacity c ON c.valid_from <= d.date
  QUALIFY row_number() OVER (PARTITION BY d.date, c.country_code, c.production_type
                             ORDER BY c.valid_from DESC, c.capacity_id DESC) = 1
), produced AS (
  SELECT date, country_code, production_type, sum(actual_load_mw) AS mw, count(DISTINCT datetime) AS hours
  FROM @silver@ s GROUP BY ALL
)
SELECT coalesce(p.date, f.date) AS date, coalesce(p.country_code, f.country_code) AS country_code,
       coalesce(p.production_type, f.production_type) AS production_type,
       coalesce(p.mw, 0) AS production_mw, CAST(coalesce(p.hours, 0) AS INTEGER) AS hours, f.capacity_mw,
       coalesce(p.mw, 0) / (24 * nullif(f.capacity_mw, 0)) AS capacity_factor
FROM produced p FULL JOIN in_force f
  ON p.date = f.date AND p.country_code = f.country_code AND p.production_type = f.production_type
