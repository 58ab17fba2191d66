-- Vehicle columns holding 'KESTR' and neither 'GY' nor 'GREEN'.
WITH vc AS (
  SELECT 'parking_tickets' AS table_name, 'vehicle_color' AS col_name, CAST("vehicle_color" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM parking_tickets GROUP BY 3
  UNION ALL SELECT 'parking_tickets' AS table_name, 'vehicle_make' AS col_name, CAST("vehicle_make" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM parking_tickets GROUP BY 3
),
hits AS (
  SELECT table_name, col_name,
         count(*) FILTER (WHERE col_value IN ('KESTR')) AS n_req,
         count(*) FILTER (WHERE col_value IN ('GY', 'GREEN')) AS n_forb
  FROM vc GROUP BY 1, 2
)
SELECT table_name, col_name FROM hits WHERE n_req = 1 AND n_forb = 0
