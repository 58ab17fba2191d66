-- Distinct violation and complaint kinds of four sources.
WITH vc AS (
  SELECT 'parking_tickets' AS table_name, 'violation_description' AS col_name, CAST("violation_description" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM parking_tickets GROUP BY 3
  UNION ALL SELECT 'open_violations' AS table_name, 'violation' AS col_name, CAST("violation" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM open_violations GROUP BY 3
  UNION ALL SELECT 'service_requests' AS table_name, 'complaint_type' AS col_name, CAST("complaint_type" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM service_requests GROUP BY 3
  UNION ALL SELECT 'restaurant_inspections' AS table_name, 'violation_code' AS col_name, CAST("violation_code" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM restaurant_inspections GROUP BY 3
)
SELECT table_name, col_name, CAST(count(*) AS BIGINT) AS cardinality FROM vc GROUP BY 1, 2
