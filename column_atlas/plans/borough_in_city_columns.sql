-- Place columns holding 'Bramleigh' but never 'BRAMLEIGH'.
WITH vc AS (
  SELECT 'service_requests' AS table_name, 'city' AS col_name, CAST("city" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM service_requests GROUP BY 3
  UNION ALL SELECT 'service_requests' AS table_name, 'borough' AS col_name, CAST("borough" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM service_requests GROUP BY 3
  UNION ALL SELECT 'place_names' AS table_name, 'City' AS col_name, CAST("City" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM place_names GROUP BY 3
  UNION ALL SELECT 'place_names' AS table_name, 'County' AS col_name, CAST("County" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM place_names GROUP BY 3
  UNION ALL SELECT 'restaurant_inspections' AS table_name, 'boro' AS col_name, CAST("boro" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM restaurant_inspections GROUP BY 3
),
hits AS (
  SELECT table_name, col_name,
         count(*) FILTER (WHERE col_value IN ('Bramleigh')) AS n_req,
         count(*) FILTER (WHERE col_value IN ('BRAMLEIGH')) AS n_forb
  FROM vc GROUP BY 1, 2
)
SELECT table_name, col_name FROM hits WHERE n_req = 1 AND n_forb = 0
