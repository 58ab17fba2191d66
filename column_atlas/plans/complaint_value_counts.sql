-- Exact value counts of every string column of the complaint table.
WITH vc AS (
  SELECT 'service_requests' AS table_name, 'agency' AS col_name, CAST("agency" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM service_requests GROUP BY 3
  UNION ALL SELECT 'service_requests' AS table_name, 'complaint_type' AS col_name, CAST("complaint_type" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM service_requests GROUP BY 3
  UNION ALL SELECT 'service_requests' AS table_name, 'descriptor' AS col_name, CAST("descriptor" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM service_requests GROUP BY 3
  UNION ALL SELECT 'service_requests' AS table_name, 'location_type' AS col_name, CAST("location_type" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM service_requests GROUP BY 3
  UNION ALL SELECT 'service_requests' AS table_name, 'incident_zip' AS col_name, CAST("incident_zip" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM service_requests GROUP BY 3
  UNION ALL SELECT 'service_requests' AS table_name, 'city' AS col_name, CAST("city" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM service_requests GROUP BY 3
  UNION ALL SELECT 'service_requests' AS table_name, 'borough' AS col_name, CAST("borough" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM service_requests GROUP BY 3
  UNION ALL SELECT 'service_requests' AS table_name, 'resolution_description' AS col_name, CAST("resolution_description" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM service_requests GROUP BY 3
  UNION ALL SELECT 'service_requests' AS table_name, 'status' AS col_name, CAST("status" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM service_requests GROUP BY 3
)
SELECT * FROM vc
