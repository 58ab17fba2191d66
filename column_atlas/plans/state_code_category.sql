-- State and borough columns against the dictionary of state codes.
WITH vc AS (
  SELECT 'parking_tickets' AS table_name, 'registration_state' AS col_name, CAST("registration_state" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM parking_tickets GROUP BY 3
  UNION ALL SELECT 'open_violations' AS table_name, 'state' AS col_name, CAST("state" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM open_violations GROUP BY 3
  UNION ALL SELECT 'service_requests' AS table_name, 'borough' AS col_name, CAST("borough" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM service_requests GROUP BY 3
  UNION ALL SELECT 'service_requests' AS table_name, 'city' AS col_name, CAST("city" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM service_requests GROUP BY 3
),
dict AS (
  SELECT 'place_names' AS table_name, 'State_short' AS col_name, CAST("State_short" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM place_names GROUP BY 3
),
vals AS (SELECT table_name, col_name, col_value FROM vc WHERE col_value IS NOT NULL AND col_value <> 'null'),
dic AS (SELECT DISTINCT col_name AS category, col_value FROM dict WHERE col_value IS NOT NULL AND col_value <> 'null'),
cols AS (SELECT DISTINCT table_name, col_name FROM vc),
cats AS (SELECT DISTINCT category FROM (VALUES ('State_short')) v(category)),
dist AS (SELECT table_name, col_name, count(*) AS n FROM vals GROUP BY 1, 2),
matched AS (
  SELECT v.table_name, v.col_name, d.category, count(*) AS m
  FROM vals v JOIN dic d ON d.col_value = v.col_value GROUP BY 1, 2, 3
)
SELECT c.table_name, c.col_name, k.category, coalesce(m.m, 0) > 0 AS has_overlap,
       CAST(coalesce(m.m, 0) AS BIGINT) AS matched_values, CAST(coalesce(d.n, 0) AS BIGINT) AS distinct_values
FROM cols c CROSS JOIN cats k
LEFT JOIN dist d ON d.table_name = c.table_name AND d.col_name = c.col_name
LEFT JOIN matched m ON m.table_name = c.table_name AND m.col_name = c.col_name AND m.category = k.category
