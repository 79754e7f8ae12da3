-- Rank of each source within its area-day by production; ties share a rank.
WITH m AS (SELECT date, country_code, production_type, sum(actual_load_mw) AS total_per_type_mw
           FROM @silver@ s GROUP BY date, country_code, production_type),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY date, country_code ORDER BY total_per_type_mw DESC) AS INTEGER) AS rank
      FROM m)
SELECT date, country_code, production_type, total_per_type_mw, rank, rank = 1 AS is_leader FROM r
