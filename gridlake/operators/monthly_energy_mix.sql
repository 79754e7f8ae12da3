-- Monthly share of each source in its area's production.
SELECT month, country_code, production_type, t AS total_per_type_mw,
       sum(t) OVER (PARTITION BY month, country_code) AS country_total_mw,
       CASE WHEN sum(t) OVER (PARTITION BY month, country_code) = 0 THEN NULL
            ELSE t / sum(t) OVER (PARTITION BY month, country_code) END AS share
FROM (SELECT CAST(date_trunc('month', date) AS DATE) AS month, country_code, production_type,
             sum(actual_load_mw) AS t
      FROM @silver@ s GROUP BY 1, 2, 3) g
