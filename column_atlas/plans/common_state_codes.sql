-- State codes present in both violation tables and the place dictionary.
WITH vc AS (
  SELECT 'parking_tickets' AS table_name, 'registration_state' AS col_name, CAST("registration_state" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM parking_tickets GROUP BY 3
  UNION ALL SELECT 'open_violations' AS table_name, 'state' AS col_name, CAST("state" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM open_violations GROUP BY 3
  UNION ALL SELECT 'place_names' AS table_name, 'State_short' AS col_name, CAST("State_short" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM place_names GROUP BY 3
)
SELECT col_value, CAST(count(*) AS BIGINT) AS n_columns FROM vc GROUP BY col_value HAVING count(*) = 3
