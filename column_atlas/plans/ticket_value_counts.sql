-- Exact value counts of every string column of the ticket table.
WITH vc AS (
  SELECT 'parking_tickets' AS table_name, 'plate_id' AS col_name, CAST("plate_id" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM parking_tickets GROUP BY 3
  UNION ALL SELECT 'parking_tickets' AS table_name, 'registration_state' AS col_name, CAST("registration_state" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM parking_tickets GROUP BY 3
  UNION ALL SELECT 'parking_tickets' AS table_name, 'plate_type' AS col_name, CAST("plate_type" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM parking_tickets GROUP BY 3
  UNION ALL SELECT 'parking_tickets' AS table_name, 'vehicle_body_type' AS col_name, CAST("vehicle_body_type" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM parking_tickets GROUP BY 3
  UNION ALL SELECT 'parking_tickets' AS table_name, 'vehicle_make' AS col_name, CAST("vehicle_make" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM parking_tickets GROUP BY 3
  UNION ALL SELECT 'parking_tickets' AS table_name, 'issuing_agency' AS col_name, CAST("issuing_agency" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM parking_tickets GROUP BY 3
  UNION ALL SELECT 'parking_tickets' AS table_name, 'violation_time' AS col_name, CAST("violation_time" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM parking_tickets GROUP BY 3
  UNION ALL SELECT 'parking_tickets' AS table_name, 'violation_county' AS col_name, CAST("violation_county" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM parking_tickets GROUP BY 3
  UNION ALL SELECT 'parking_tickets' AS table_name, 'house_number' AS col_name, CAST("house_number" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM parking_tickets GROUP BY 3
  UNION ALL SELECT 'parking_tickets' AS table_name, 'street_name' AS col_name, CAST("street_name" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM parking_tickets GROUP BY 3
  UNION ALL SELECT 'parking_tickets' AS table_name, 'vehicle_color' AS col_name, CAST("vehicle_color" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM parking_tickets GROUP BY 3
  UNION ALL SELECT 'parking_tickets' AS table_name, 'violation_description' AS col_name, CAST("violation_description" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM parking_tickets GROUP BY 3
)
SELECT * FROM vc
