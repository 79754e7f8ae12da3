-- Raw codes and sources equal to a known value only after trimming and ignoring case.
WITH known AS (
  SELECT 'country_code' AS field, country_code AS canonical FROM areas WHERE country_code IS NOT NULL
  UNION ALL
  SELECT 'production_type', unnest(['Solar', 'Wind', 'Hydro', 'Nuclear', 'Gas', 'Coal', 'Oil'])
), vals AS (
  SELECT 'country_code' AS field, country_code AS raw_value, count(*) AS rows FROM readings
  WHERE country_code IS NOT NULL GROUP BY country_code
  UNION ALL
  SELECT 'production_type', production_type, count(*) FROM readings
  WHERE production_type IS NOT NULL GROUP BY production_type
)
SELECT v.field, v.raw_value, k.canonical, v.rows
FROM vals v JOIN known k
  ON k.field = v.field
 AND lower(regexp_replace(v.raw_value, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(k.canonical, '^\s+|\s+$', '', 'g'))
WHERE v.raw_value NOT IN (SELECT canonical FROM known k2 WHERE k2.field = v.field)
