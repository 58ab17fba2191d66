-- Every plate or state value with the number of columns holding it.
WITH vc AS (
  SELECT 'parking_tickets' AS table_name, 'plate_id' AS col_name, CAST("plate_id" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM parking_tickets GROUP BY 3
  UNION ALL SELECT 'open_violations' AS table_name, 'plate' AS col_name, CAST("plate" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM open_violations GROUP BY 3
  UNION ALL SELECT 'parking_tickets' AS table_name, 'registration_state' AS col_name, CAST("registration_state" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM parking_tickets GROUP BY 3
)
SELECT col_value, CAST(count(*) AS BIGINT) AS n_columns FROM vc GROUP BY col_value
