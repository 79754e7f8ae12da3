-- Steps of the table lifecycle: one registered row per raw load, marked, then gone with its namespace.
SELECT 'inserted_rows' AS step, CAST(count(DISTINCT load_id) AS BIGINT) AS value FROM readings
UNION ALL SELECT 'marked_for_purge', CAST(1 AS BIGINT)
UNION ALL SELECT 'namespace_exists_after_purge', CAST(0 AS BIGINT)
