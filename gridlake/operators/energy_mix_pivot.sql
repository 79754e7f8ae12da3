-- One row per area-day with each of the seven sources' production as a column.
SELECT date, country_code,
  sum(actual_load_mw) FILTER (WHERE production_type = 'Solar') AS solar_mw,
  sum(actual_load_mw) FILTER (WHERE production_type = 'Wind') AS wind_mw,
  sum(actual_load_mw) FILTER (WHERE production_type = 'Hydro') AS hydro_mw,
  sum(actual_load_mw) FILTER (WHERE production_type = 'Nuclear') AS nuclear_mw,
  sum(actual_load_mw) FILTER (WHERE production_type = 'Gas') AS gas_mw,
  sum(actual_load_mw) FILTER (WHERE production_type = 'Coal') AS coal_mw,
  sum(actual_load_mw) FILTER (WHERE production_type = 'Oil') AS oil_mw,
  sum(actual_load_mw) FILTER (WHERE production_type IS NULL OR production_type NOT IN
      ('Solar', 'Wind', 'Hydro', 'Nuclear', 'Gas', 'Coal', 'Oil')) AS other_mw
FROM @silver@ s GROUP BY date, country_code
