-- Statistics of every column of the ticket table.
WITH stats AS (
  SELECT 'parking_tickets' AS table_name, 'summons_number' AS col_name, 1 AS ordinal, 'bigint' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("summons_number") AS BIGINT) AS null_count, min(CAST("summons_number" AS DOUBLE)) FILTER (WHERE isfinite(CAST("summons_number" AS DOUBLE))) AS num_min, max(CAST("summons_number" AS DOUBLE)) FILTER (WHERE isfinite(CAST("summons_number" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM parking_tickets
  UNION ALL SELECT 'parking_tickets' AS table_name, 'plate_id' AS col_name, 2 AS ordinal, 'string' AS data_type, 'string' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("plate_id") AS BIGINT) AS null_count, CAST(NULL AS DOUBLE) AS num_min, CAST(NULL AS DOUBLE) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM parking_tickets
  UNION ALL SELECT 'parking_tickets' AS table_name, 'registration_state' AS col_name, 3 AS ordinal, 'string' AS data_type, 'string' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("registration_state") AS BIGINT) AS null_count, CAST(NULL AS DOUBLE) AS num_min, CAST(NULL AS DOUBLE) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM parking_tickets
  UNION ALL SELECT 'parking_tickets' AS table_name, 'plate_type' AS col_name, 4 AS ordinal, 'string' AS data_type, 'string' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("plate_type") AS BIGINT) AS null_count, CAST(NULL AS DOUBLE) AS num_min, CAST(NULL AS DOUBLE) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM parking_tickets
  UNION ALL SELECT 'parking_tickets' AS table_name, 'issue_date' AS col_name, 5 AS ordinal, 'timestamp_ntz' AS data_type, 'time' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("issue_date") AS BIGINT) AS null_count, CAST(NULL AS DOUBLE) AS num_min, CAST(NULL AS DOUBLE) AS num_max, min(CAST("issue_date" AS TIMESTAMP)) AS time_min, max(CAST("issue_date" AS TIMESTAMP)) AS time_max FROM parking_tickets
  UNION ALL SELECT 'parking_tickets' AS table_name, 'violation_code' AS col_name, 6 AS ordinal, 'int' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("violation_code") AS BIGINT) AS null_count, min(CAST("violation_code" AS DOUBLE)) FILTER (WHERE isfinite(CAST("violation_code" AS DOUBLE))) AS num_min, max(CAST("violation_code" AS DOUBLE)) FILTER (WHERE isfinite(CAST("violation_code" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM parking_tickets
  UNION ALL SELECT 'parking_tickets' AS table_name, 'vehicle_body_type' AS col_name, 7 AS ordinal, 'string' AS data_type, 'string' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("vehicle_body_type") AS BIGINT) AS null_count, CAST(NULL AS DOUBLE) AS num_min, CAST(NULL AS DOUBLE) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM parking_tickets
  UNION ALL SELECT 'parking_tickets' AS table_name, 'vehicle_make' AS col_name, 8 AS ordinal, 'string' AS data_type, 'string' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("vehicle_make") AS BIGINT) AS null_count, CAST(NULL AS DOUBLE) AS num_min, CAST(NULL AS DOUBLE) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM parking_tickets
  UNION ALL SELECT 'parking_tickets' AS table_name, 'issuing_agency' AS col_name, 9 AS ordinal, 'string' AS data_type, 'string' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("issuing_agency") AS BIGINT) AS null_count, CAST(NULL AS DOUBLE) AS num_min, CAST(NULL AS DOUBLE) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM parking_tickets
  UNION ALL SELECT 'parking_tickets' AS table_name, 'street_code1' AS col_name, 10 AS ordinal, 'int' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("street_code1") AS BIGINT) AS null_count, min(CAST("street_code1" AS DOUBLE)) FILTER (WHERE isfinite(CAST("street_code1" AS DOUBLE))) AS num_min, max(CAST("street_code1" AS DOUBLE)) FILTER (WHERE isfinite(CAST("street_code1" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM parking_tickets
  UNION ALL SELECT 'parking_tickets' AS table_name, 'vehicle_expiration_date' AS col_name, 11 AS ordinal, 'int' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("vehicle_expiration_date") AS BIGINT) AS null_count, min(CAST("vehicle_expiration_date" AS DOUBLE)) FILTER (WHERE isfinite(CAST("vehicle_expiration_date" AS DOUBLE))) AS num_min, max(CAST("vehicle_expiration_date" AS DOUBLE)) FILTER (WHERE isfinite(CAST("vehicle_expiration_date" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM parking_tickets
  UNION ALL SELECT 'parking_tickets' AS table_name, 'violation_location' AS col_name, 12 AS ordinal, 'int' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("violation_location") AS BIGINT) AS null_count, min(CAST("violation_location" AS DOUBLE)) FILTER (WHERE isfinite(CAST("violation_location" AS DOUBLE))) AS num_min, max(CAST("violation_location" AS DOUBLE)) FILTER (WHERE isfinite(CAST("violation_location" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM parking_tickets
  UNION ALL SELECT 'parking_tickets' AS table_name, 'violation_precinct' AS col_name, 13 AS ordinal, 'int' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("violation_precinct") AS BIGINT) AS null_count, min(CAST("violation_precinct" AS DOUBLE)) FILTER (WHERE isfinite(CAST("violation_precinct" AS DOUBLE))) AS num_min, max(CAST("violation_precinct" AS DOUBLE)) FILTER (WHERE isfinite(CAST("violation_precinct" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM parking_tickets
  UNION ALL SELECT 'parking_tickets' AS table_name, 'violation_time' AS col_name, 14 AS ordinal, 'string' AS data_type, 'string' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("violation_time") AS BIGINT) AS null_count, CAST(NULL AS DOUBLE) AS num_min, CAST(NULL AS DOUBLE) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM parking_tickets
  UNION ALL SELECT 'parking_tickets' AS table_name, 'violation_county' AS col_name, 15 AS ordinal, 'string' AS data_type, 'string' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("violation_county") AS BIGINT) AS null_count, CAST(NULL AS DOUBLE) AS num_min, CAST(NULL AS DOUBLE) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM parking_tickets
  UNION ALL SELECT 'parking_tickets' AS table_name, 'house_number' AS col_name, 16 AS ordinal, 'string' AS data_type, 'string' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("house_number") AS BIGINT) AS null_count, CAST(NULL AS DOUBLE) AS num_min, CAST(NULL AS DOUBLE) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM parking_tickets
  UNION ALL SELECT 'parking_tickets' AS table_name, 'street_name' AS col_name, 17 AS ordinal, 'string' AS data_type, 'string' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("street_name") AS BIGINT) AS null_count, CAST(NULL AS DOUBLE) AS num_min, CAST(NULL AS DOUBLE) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM parking_tickets
  UNION ALL SELECT 'parking_tickets' AS table_name, 'vehicle_color' AS col_name, 18 AS ordinal, 'string' AS data_type, 'string' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("vehicle_color") AS BIGINT) AS null_count, CAST(NULL AS DOUBLE) AS num_min, CAST(NULL AS DOUBLE) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM parking_tickets
  UNION ALL SELECT 'parking_tickets' AS table_name, 'vehicle_year' AS col_name, 19 AS ordinal, 'int' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("vehicle_year") AS BIGINT) AS null_count, min(CAST("vehicle_year" AS DOUBLE)) FILTER (WHERE isfinite(CAST("vehicle_year" AS DOUBLE))) AS num_min, max(CAST("vehicle_year" AS DOUBLE)) FILTER (WHERE isfinite(CAST("vehicle_year" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM parking_tickets
  UNION ALL SELECT 'parking_tickets' AS table_name, 'unregistered_vehicle' AS col_name, 20 AS ordinal, 'boolean' AS data_type, 'boolean' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("unregistered_vehicle") AS BIGINT) AS null_count, min(CAST("unregistered_vehicle" AS DOUBLE)) FILTER (WHERE isfinite(CAST("unregistered_vehicle" AS DOUBLE))) AS num_min, max(CAST("unregistered_vehicle" AS DOUBLE)) FILTER (WHERE isfinite(CAST("unregistered_vehicle" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM parking_tickets
  UNION ALL SELECT 'parking_tickets' AS table_name, 'violation_description' AS col_name, 21 AS ordinal, 'string' AS data_type, 'string' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("violation_description") AS BIGINT) AS null_count, CAST(NULL AS DOUBLE) AS num_min, CAST(NULL AS DOUBLE) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM parking_tickets
)
SELECT table_name, col_name, ordinal, data_type, kind, row_count, null_count, num_min, num_max, time_min, time_max FROM stats
