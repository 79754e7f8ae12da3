-- Each source's share of its area's daily production, checked with two windows and DISTINCT.
SELECT DISTINCT date, country_code, production_type,
  sum(actual_load_mw) OVER (PARTITION BY date, country_code) AS country_total_mw,
  sum(actual_load_mw) OVER (PARTITION BY date, country_code, production_type) AS total_per_type_mw,
  CASE WHEN sum(actual_load_mw) OVER (PARTITION BY date, country_code) = 0 THEN NULL
       ELSE sum(actual_load_mw) OVER (PARTITION BY date, country_code, production_type)
            / sum(actual_load_mw) OVER (PARTITION BY date, country_code) END AS pct_of_total
FROM @silver@ s
