-- Daily share of Solar, Wind and Hydro in each area's production.
SELECT date, country_code,
       coalesce(sum(actual_load_mw) FILTER (WHERE production_type IN ('Solar', 'Wind', 'Hydro')), 0) AS renewable_mw,
       sum(actual_load_mw) AS total_mw,
       CASE WHEN sum(actual_load_mw) = 0 THEN NULL
            ELSE coalesce(sum(actual_load_mw) FILTER (WHERE production_type IN ('Solar', 'Wind', 'Hydro')), 0)
                 / sum(actual_load_mw) END AS renewable_share
FROM @silver@ s GROUP BY date, country_code
