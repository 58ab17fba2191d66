-- Statistics of every column of the eight city tables.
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
  UNION ALL SELECT 'open_violations' AS table_name, 'summons_number' AS col_name, 1 AS ordinal, 'bigint' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("summons_number") AS BIGINT) AS null_count, min(CAST("summons_number" AS DOUBLE)) FILTER (WHERE isfinite(CAST("summons_number" AS DOUBLE))) AS num_min, max(CAST("summons_number" AS DOUBLE)) FILTER (WHERE isfinite(CAST("summons_number" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM open_violations
  UNION ALL SELECT 'open_violations' AS table_name, 'plate' AS col_name, 2 AS ordinal, 'string' AS data_type, 'string' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("plate") AS BIGINT) AS null_count, CAST(NULL AS DOUBLE) AS num_min, CAST(NULL AS DOUBLE) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM open_violations
  UNION ALL SELECT 'open_violations' AS table_name, 'state' AS col_name, 3 AS ordinal, 'string' AS data_type, 'string' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("state") AS BIGINT) AS null_count, CAST(NULL AS DOUBLE) AS num_min, CAST(NULL AS DOUBLE) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM open_violations
  UNION ALL SELECT 'open_violations' AS table_name, 'license_type' AS col_name, 4 AS ordinal, 'string' AS data_type, 'string' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("license_type") AS BIGINT) AS null_count, CAST(NULL AS DOUBLE) AS num_min, CAST(NULL AS DOUBLE) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM open_violations
  UNION ALL SELECT 'open_violations' AS table_name, 'issue_date' AS col_name, 5 AS ordinal, 'string' AS data_type, 'string' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("issue_date") AS BIGINT) AS null_count, CAST(NULL AS DOUBLE) AS num_min, CAST(NULL AS DOUBLE) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM open_violations
  UNION ALL SELECT 'open_violations' AS table_name, 'violation_time' AS col_name, 6 AS ordinal, 'string' AS data_type, 'string' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("violation_time") AS BIGINT) AS null_count, CAST(NULL AS DOUBLE) AS num_min, CAST(NULL AS DOUBLE) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM open_violations
  UNION ALL SELECT 'open_violations' AS table_name, 'violation' AS col_name, 7 AS ordinal, 'string' AS data_type, 'string' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("violation") AS BIGINT) AS null_count, CAST(NULL AS DOUBLE) AS num_min, CAST(NULL AS DOUBLE) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM open_violations
  UNION ALL SELECT 'open_violations' AS table_name, 'fine_amount' AS col_name, 8 AS ordinal, 'double' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("fine_amount") AS BIGINT) AS null_count, min(CAST("fine_amount" AS DOUBLE)) FILTER (WHERE isfinite(CAST("fine_amount" AS DOUBLE))) AS num_min, max(CAST("fine_amount" AS DOUBLE)) FILTER (WHERE isfinite(CAST("fine_amount" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM open_violations
  UNION ALL SELECT 'open_violations' AS table_name, 'penalty_amount' AS col_name, 9 AS ordinal, 'double' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("penalty_amount") AS BIGINT) AS null_count, min(CAST("penalty_amount" AS DOUBLE)) FILTER (WHERE isfinite(CAST("penalty_amount" AS DOUBLE))) AS num_min, max(CAST("penalty_amount" AS DOUBLE)) FILTER (WHERE isfinite(CAST("penalty_amount" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM open_violations
  UNION ALL SELECT 'open_violations' AS table_name, 'interest_amount' AS col_name, 10 AS ordinal, 'double' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("interest_amount") AS BIGINT) AS null_count, min(CAST("interest_amount" AS DOUBLE)) FILTER (WHERE isfinite(CAST("interest_amount" AS DOUBLE))) AS num_min, max(CAST("interest_amount" AS DOUBLE)) FILTER (WHERE isfinite(CAST("interest_amount" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM open_violations
  UNION ALL SELECT 'open_violations' AS table_name, 'reduction_amount' AS col_name, 11 AS ordinal, 'double' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("reduction_amount") AS BIGINT) AS null_count, min(CAST("reduction_amount" AS DOUBLE)) FILTER (WHERE isfinite(CAST("reduction_amount" AS DOUBLE))) AS num_min, max(CAST("reduction_amount" AS DOUBLE)) FILTER (WHERE isfinite(CAST("reduction_amount" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM open_violations
  UNION ALL SELECT 'open_violations' AS table_name, 'payment_amount' AS col_name, 12 AS ordinal, 'double' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("payment_amount") AS BIGINT) AS null_count, min(CAST("payment_amount" AS DOUBLE)) FILTER (WHERE isfinite(CAST("payment_amount" AS DOUBLE))) AS num_min, max(CAST("payment_amount" AS DOUBLE)) FILTER (WHERE isfinite(CAST("payment_amount" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM open_violations
  UNION ALL SELECT 'open_violations' AS table_name, 'amount_due' AS col_name, 13 AS ordinal, 'double' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("amount_due") AS BIGINT) AS null_count, min(CAST("amount_due" AS DOUBLE)) FILTER (WHERE isfinite(CAST("amount_due" AS DOUBLE))) AS num_min, max(CAST("amount_due" AS DOUBLE)) FILTER (WHERE isfinite(CAST("amount_due" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM open_violations
  UNION ALL SELECT 'open_violations' AS table_name, 'precinct' AS col_name, 14 AS ordinal, 'int' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("precinct") AS BIGINT) AS null_count, min(CAST("precinct" AS DOUBLE)) FILTER (WHERE isfinite(CAST("precinct" AS DOUBLE))) AS num_min, max(CAST("precinct" AS DOUBLE)) FILTER (WHERE isfinite(CAST("precinct" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM open_violations
  UNION ALL SELECT 'open_violations' AS table_name, 'county' AS col_name, 15 AS ordinal, 'string' AS data_type, 'string' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("county") AS BIGINT) AS null_count, CAST(NULL AS DOUBLE) AS num_min, CAST(NULL AS DOUBLE) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM open_violations
  UNION ALL SELECT 'open_violations' AS table_name, 'issuing_agency' AS col_name, 16 AS ordinal, 'string' AS data_type, 'string' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("issuing_agency") AS BIGINT) AS null_count, CAST(NULL AS DOUBLE) AS num_min, CAST(NULL AS DOUBLE) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM open_violations
  UNION ALL SELECT 'open_violations' AS table_name, 'violation_status' AS col_name, 17 AS ordinal, 'string' AS data_type, 'string' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("violation_status") AS BIGINT) AS null_count, CAST(NULL AS DOUBLE) AS num_min, CAST(NULL AS DOUBLE) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM open_violations
  UNION ALL SELECT 'open_violations' AS table_name, 'judgment_entry_date' AS col_name, 18 AS ordinal, 'string' AS data_type, 'string' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("judgment_entry_date") AS BIGINT) AS null_count, CAST(NULL AS DOUBLE) AS num_min, CAST(NULL AS DOUBLE) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM open_violations
  UNION ALL SELECT 'open_violations' AS table_name, 'paid' AS col_name, 19 AS ordinal, 'boolean' AS data_type, 'boolean' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("paid") AS BIGINT) AS null_count, min(CAST("paid" AS DOUBLE)) FILTER (WHERE isfinite(CAST("paid" AS DOUBLE))) AS num_min, max(CAST("paid" AS DOUBLE)) FILTER (WHERE isfinite(CAST("paid" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM open_violations
  UNION ALL SELECT 'service_requests' AS table_name, 'unique_key' AS col_name, 1 AS ordinal, 'bigint' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("unique_key") AS BIGINT) AS null_count, min(CAST("unique_key" AS DOUBLE)) FILTER (WHERE isfinite(CAST("unique_key" AS DOUBLE))) AS num_min, max(CAST("unique_key" AS DOUBLE)) FILTER (WHERE isfinite(CAST("unique_key" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM service_requests
  UNION ALL SELECT 'service_requests' AS table_name, 'created_date' AS col_name, 2 AS ordinal, 'timestamp' AS data_type, 'time' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("created_date") AS BIGINT) AS null_count, CAST(NULL AS DOUBLE) AS num_min, CAST(NULL AS DOUBLE) AS num_max, min(timezone('UTC', "created_date")) AS time_min, max(timezone('UTC', "created_date")) AS time_max FROM service_requests
  UNION ALL SELECT 'service_requests' AS table_name, 'closed_date' AS col_name, 3 AS ordinal, 'timestamp' AS data_type, 'time' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("closed_date") AS BIGINT) AS null_count, CAST(NULL AS DOUBLE) AS num_min, CAST(NULL AS DOUBLE) AS num_max, min(timezone('UTC', "closed_date")) AS time_min, max(timezone('UTC', "closed_date")) AS time_max FROM service_requests
  UNION ALL SELECT 'service_requests' AS table_name, 'agency' AS col_name, 4 AS ordinal, 'string' AS data_type, 'string' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("agency") AS BIGINT) AS null_count, CAST(NULL AS DOUBLE) AS num_min, CAST(NULL AS DOUBLE) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM service_requests
  UNION ALL SELECT 'service_requests' AS table_name, 'complaint_type' AS col_name, 5 AS ordinal, 'string' AS data_type, 'string' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("complaint_type") AS BIGINT) AS null_count, CAST(NULL AS DOUBLE) AS num_min, CAST(NULL AS DOUBLE) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM service_requests
  UNION ALL SELECT 'service_requests' AS table_name, 'descriptor' AS col_name, 6 AS ordinal, 'string' AS data_type, 'string' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("descriptor") AS BIGINT) AS null_count, CAST(NULL AS DOUBLE) AS num_min, CAST(NULL AS DOUBLE) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM service_requests
  UNION ALL SELECT 'service_requests' AS table_name, 'location_type' AS col_name, 7 AS ordinal, 'string' AS data_type, 'string' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("location_type") AS BIGINT) AS null_count, CAST(NULL AS DOUBLE) AS num_min, CAST(NULL AS DOUBLE) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM service_requests
  UNION ALL SELECT 'service_requests' AS table_name, 'incident_zip' AS col_name, 8 AS ordinal, 'string' AS data_type, 'string' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("incident_zip") AS BIGINT) AS null_count, CAST(NULL AS DOUBLE) AS num_min, CAST(NULL AS DOUBLE) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM service_requests
  UNION ALL SELECT 'service_requests' AS table_name, 'city' AS col_name, 9 AS ordinal, 'string' AS data_type, 'string' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("city") AS BIGINT) AS null_count, CAST(NULL AS DOUBLE) AS num_min, CAST(NULL AS DOUBLE) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM service_requests
  UNION ALL SELECT 'service_requests' AS table_name, 'borough' AS col_name, 10 AS ordinal, 'string' AS data_type, 'string' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("borough") AS BIGINT) AS null_count, CAST(NULL AS DOUBLE) AS num_min, CAST(NULL AS DOUBLE) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM service_requests
  UNION ALL SELECT 'service_requests' AS table_name, 'latitude' AS col_name, 11 AS ordinal, 'double' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("latitude") AS BIGINT) AS null_count, min(CAST("latitude" AS DOUBLE)) FILTER (WHERE isfinite(CAST("latitude" AS DOUBLE))) AS num_min, max(CAST("latitude" AS DOUBLE)) FILTER (WHERE isfinite(CAST("latitude" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM service_requests
  UNION ALL SELECT 'service_requests' AS table_name, 'longitude' AS col_name, 12 AS ordinal, 'double' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("longitude") AS BIGINT) AS null_count, min(CAST("longitude" AS DOUBLE)) FILTER (WHERE isfinite(CAST("longitude" AS DOUBLE))) AS num_min, max(CAST("longitude" AS DOUBLE)) FILTER (WHERE isfinite(CAST("longitude" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM service_requests
  UNION ALL SELECT 'service_requests' AS table_name, 'location' AS col_name, 13 AS ordinal, 'struct<latitude:double,longitude:double,human_address:string>' AS data_type, 'other' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("location") AS BIGINT) AS null_count, CAST(NULL AS DOUBLE) AS num_min, CAST(NULL AS DOUBLE) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM service_requests
  UNION ALL SELECT 'service_requests' AS table_name, 'resolution_description' AS col_name, 14 AS ordinal, 'string' AS data_type, 'string' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("resolution_description") AS BIGINT) AS null_count, CAST(NULL AS DOUBLE) AS num_min, CAST(NULL AS DOUBLE) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM service_requests
  UNION ALL SELECT 'service_requests' AS table_name, 'status' AS col_name, 15 AS ordinal, 'string' AS data_type, 'string' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("status") AS BIGINT) AS null_count, CAST(NULL AS DOUBLE) AS num_min, CAST(NULL AS DOUBLE) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM service_requests
  UNION ALL SELECT 'restaurant_inspections' AS table_name, 'camis' AS col_name, 1 AS ordinal, 'bigint' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("camis") AS BIGINT) AS null_count, min(CAST("camis" AS DOUBLE)) FILTER (WHERE isfinite(CAST("camis" AS DOUBLE))) AS num_min, max(CAST("camis" AS DOUBLE)) FILTER (WHERE isfinite(CAST("camis" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM restaurant_inspections
  UNION ALL SELECT 'restaurant_inspections' AS table_name, 'dba' AS col_name, 2 AS ordinal, 'string' AS data_type, 'string' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("dba") AS BIGINT) AS null_count, CAST(NULL AS DOUBLE) AS num_min, CAST(NULL AS DOUBLE) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM restaurant_inspections
  UNION ALL SELECT 'restaurant_inspections' AS table_name, 'boro' AS col_name, 3 AS ordinal, 'string' AS data_type, 'string' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("boro") AS BIGINT) AS null_count, CAST(NULL AS DOUBLE) AS num_min, CAST(NULL AS DOUBLE) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM restaurant_inspections
  UNION ALL SELECT 'restaurant_inspections' AS table_name, 'building' AS col_name, 4 AS ordinal, 'string' AS data_type, 'string' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("building") AS BIGINT) AS null_count, CAST(NULL AS DOUBLE) AS num_min, CAST(NULL AS DOUBLE) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM restaurant_inspections
  UNION ALL SELECT 'restaurant_inspections' AS table_name, 'street' AS col_name, 5 AS ordinal, 'string' AS data_type, 'string' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("street") AS BIGINT) AS null_count, CAST(NULL AS DOUBLE) AS num_min, CAST(NULL AS DOUBLE) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM restaurant_inspections
  UNION ALL SELECT 'restaurant_inspections' AS table_name, 'zipcode' AS col_name, 6 AS ordinal, 'int' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("zipcode") AS BIGINT) AS null_count, min(CAST("zipcode" AS DOUBLE)) FILTER (WHERE isfinite(CAST("zipcode" AS DOUBLE))) AS num_min, max(CAST("zipcode" AS DOUBLE)) FILTER (WHERE isfinite(CAST("zipcode" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM restaurant_inspections
  UNION ALL SELECT 'restaurant_inspections' AS table_name, 'phone' AS col_name, 7 AS ordinal, 'string' AS data_type, 'string' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("phone") AS BIGINT) AS null_count, CAST(NULL AS DOUBLE) AS num_min, CAST(NULL AS DOUBLE) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM restaurant_inspections
  UNION ALL SELECT 'restaurant_inspections' AS table_name, 'cuisine_description' AS col_name, 8 AS ordinal, 'string' AS data_type, 'string' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("cuisine_description") AS BIGINT) AS null_count, CAST(NULL AS DOUBLE) AS num_min, CAST(NULL AS DOUBLE) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM restaurant_inspections
  UNION ALL SELECT 'restaurant_inspections' AS table_name, 'inspection_date' AS col_name, 9 AS ordinal, 'date' AS data_type, 'time' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("inspection_date") AS BIGINT) AS null_count, CAST(NULL AS DOUBLE) AS num_min, CAST(NULL AS DOUBLE) AS num_max, min(CAST("inspection_date" AS TIMESTAMP)) AS time_min, max(CAST("inspection_date" AS TIMESTAMP)) AS time_max FROM restaurant_inspections
  UNION ALL SELECT 'restaurant_inspections' AS table_name, 'action' AS col_name, 10 AS ordinal, 'string' AS data_type, 'string' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("action") AS BIGINT) AS null_count, CAST(NULL AS DOUBLE) AS num_min, CAST(NULL AS DOUBLE) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM restaurant_inspections
  UNION ALL SELECT 'restaurant_inspections' AS table_name, 'violation_code' AS col_name, 11 AS ordinal, 'string' AS data_type, 'string' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("violation_code") AS BIGINT) AS null_count, CAST(NULL AS DOUBLE) AS num_min, CAST(NULL AS DOUBLE) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM restaurant_inspections
  UNION ALL SELECT 'restaurant_inspections' AS table_name, 'violation_description' AS col_name, 12 AS ordinal, 'string' AS data_type, 'string' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("violation_description") AS BIGINT) AS null_count, CAST(NULL AS DOUBLE) AS num_min, CAST(NULL AS DOUBLE) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM restaurant_inspections
  UNION ALL SELECT 'restaurant_inspections' AS table_name, 'critical_flag' AS col_name, 13 AS ordinal, 'string' AS data_type, 'string' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("critical_flag") AS BIGINT) AS null_count, CAST(NULL AS DOUBLE) AS num_min, CAST(NULL AS DOUBLE) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM restaurant_inspections
  UNION ALL SELECT 'restaurant_inspections' AS table_name, 'score' AS col_name, 14 AS ordinal, 'int' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("score") AS BIGINT) AS null_count, min(CAST("score" AS DOUBLE)) FILTER (WHERE isfinite(CAST("score" AS DOUBLE))) AS num_min, max(CAST("score" AS DOUBLE)) FILTER (WHERE isfinite(CAST("score" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM restaurant_inspections
  UNION ALL SELECT 'restaurant_inspections' AS table_name, 'grade' AS col_name, 15 AS ordinal, 'string' AS data_type, 'string' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("grade") AS BIGINT) AS null_count, CAST(NULL AS DOUBLE) AS num_min, CAST(NULL AS DOUBLE) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM restaurant_inspections
  UNION ALL SELECT 'restaurant_inspections' AS table_name, 'record_date' AS col_name, 16 AS ordinal, 'timestamp_ntz' AS data_type, 'time' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("record_date") AS BIGINT) AS null_count, CAST(NULL AS DOUBLE) AS num_min, CAST(NULL AS DOUBLE) AS num_max, min(CAST("record_date" AS TIMESTAMP)) AS time_min, max(CAST("record_date" AS TIMESTAMP)) AS time_max FROM restaurant_inspections
  UNION ALL SELECT 'restaurant_inspections' AS table_name, 'latitude' AS col_name, 17 AS ordinal, 'double' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("latitude") AS BIGINT) AS null_count, min(CAST("latitude" AS DOUBLE)) FILTER (WHERE isfinite(CAST("latitude" AS DOUBLE))) AS num_min, max(CAST("latitude" AS DOUBLE)) FILTER (WHERE isfinite(CAST("latitude" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM restaurant_inspections
  UNION ALL SELECT 'restaurant_inspections' AS table_name, 'longitude' AS col_name, 18 AS ordinal, 'double' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("longitude") AS BIGINT) AS null_count, min(CAST("longitude" AS DOUBLE)) FILTER (WHERE isfinite(CAST("longitude" AS DOUBLE))) AS num_min, max(CAST("longitude" AS DOUBLE)) FILTER (WHERE isfinite(CAST("longitude" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM restaurant_inspections
  UNION ALL SELECT 'restaurant_inspections' AS table_name, 'bbl' AS col_name, 19 AS ordinal, 'decimal(10,0)' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("bbl") AS BIGINT) AS null_count, min(CAST("bbl" AS DOUBLE)) FILTER (WHERE isfinite(CAST("bbl" AS DOUBLE))) AS num_min, max(CAST("bbl" AS DOUBLE)) FILTER (WHERE isfinite(CAST("bbl" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM restaurant_inspections
  UNION ALL SELECT 'school_enrollment' AS table_name, 'dbn' AS col_name, 1 AS ordinal, 'string' AS data_type, 'string' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("dbn") AS BIGINT) AS null_count, CAST(NULL AS DOUBLE) AS num_min, CAST(NULL AS DOUBLE) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM school_enrollment
  UNION ALL SELECT 'school_enrollment' AS table_name, 'school_name' AS col_name, 2 AS ordinal, 'string' AS data_type, 'string' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("school_name") AS BIGINT) AS null_count, CAST(NULL AS DOUBLE) AS num_min, CAST(NULL AS DOUBLE) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM school_enrollment
  UNION ALL SELECT 'school_enrollment' AS table_name, 'grade' AS col_name, 3 AS ordinal, 'string' AS data_type, 'string' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("grade") AS BIGINT) AS null_count, CAST(NULL AS DOUBLE) AS num_min, CAST(NULL AS DOUBLE) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM school_enrollment
  UNION ALL SELECT 'school_enrollment' AS table_name, 'y2008' AS col_name, 4 AS ordinal, 'int' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("y2008") AS BIGINT) AS null_count, min(CAST("y2008" AS DOUBLE)) FILTER (WHERE isfinite(CAST("y2008" AS DOUBLE))) AS num_min, max(CAST("y2008" AS DOUBLE)) FILTER (WHERE isfinite(CAST("y2008" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM school_enrollment
  UNION ALL SELECT 'school_enrollment' AS table_name, 'y2009' AS col_name, 5 AS ordinal, 'int' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("y2009") AS BIGINT) AS null_count, min(CAST("y2009" AS DOUBLE)) FILTER (WHERE isfinite(CAST("y2009" AS DOUBLE))) AS num_min, max(CAST("y2009" AS DOUBLE)) FILTER (WHERE isfinite(CAST("y2009" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM school_enrollment
  UNION ALL SELECT 'school_enrollment' AS table_name, 'y2010' AS col_name, 6 AS ordinal, 'int' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("y2010") AS BIGINT) AS null_count, min(CAST("y2010" AS DOUBLE)) FILTER (WHERE isfinite(CAST("y2010" AS DOUBLE))) AS num_min, max(CAST("y2010" AS DOUBLE)) FILTER (WHERE isfinite(CAST("y2010" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM school_enrollment
  UNION ALL SELECT 'school_enrollment' AS table_name, 'y2011' AS col_name, 7 AS ordinal, 'int' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("y2011") AS BIGINT) AS null_count, min(CAST("y2011" AS DOUBLE)) FILTER (WHERE isfinite(CAST("y2011" AS DOUBLE))) AS num_min, max(CAST("y2011" AS DOUBLE)) FILTER (WHERE isfinite(CAST("y2011" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM school_enrollment
  UNION ALL SELECT 'school_enrollment' AS table_name, 'y2012' AS col_name, 8 AS ordinal, 'int' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("y2012") AS BIGINT) AS null_count, min(CAST("y2012" AS DOUBLE)) FILTER (WHERE isfinite(CAST("y2012" AS DOUBLE))) AS num_min, max(CAST("y2012" AS DOUBLE)) FILTER (WHERE isfinite(CAST("y2012" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM school_enrollment
  UNION ALL SELECT 'school_enrollment' AS table_name, 'y2013' AS col_name, 9 AS ordinal, 'int' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("y2013") AS BIGINT) AS null_count, min(CAST("y2013" AS DOUBLE)) FILTER (WHERE isfinite(CAST("y2013" AS DOUBLE))) AS num_min, max(CAST("y2013" AS DOUBLE)) FILTER (WHERE isfinite(CAST("y2013" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM school_enrollment
  UNION ALL SELECT 'school_enrollment' AS table_name, 'y2014' AS col_name, 10 AS ordinal, 'int' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("y2014") AS BIGINT) AS null_count, min(CAST("y2014" AS DOUBLE)) FILTER (WHERE isfinite(CAST("y2014" AS DOUBLE))) AS num_min, max(CAST("y2014" AS DOUBLE)) FILTER (WHERE isfinite(CAST("y2014" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM school_enrollment
  UNION ALL SELECT 'school_enrollment' AS table_name, 'y2015' AS col_name, 11 AS ordinal, 'int' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("y2015") AS BIGINT) AS null_count, min(CAST("y2015" AS DOUBLE)) FILTER (WHERE isfinite(CAST("y2015" AS DOUBLE))) AS num_min, max(CAST("y2015" AS DOUBLE)) FILTER (WHERE isfinite(CAST("y2015" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM school_enrollment
  UNION ALL SELECT 'school_enrollment' AS table_name, 'y2016' AS col_name, 12 AS ordinal, 'int' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("y2016") AS BIGINT) AS null_count, min(CAST("y2016" AS DOUBLE)) FILTER (WHERE isfinite(CAST("y2016" AS DOUBLE))) AS num_min, max(CAST("y2016" AS DOUBLE)) FILTER (WHERE isfinite(CAST("y2016" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM school_enrollment
  UNION ALL SELECT 'school_enrollment' AS table_name, 'y2017' AS col_name, 13 AS ordinal, 'int' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("y2017") AS BIGINT) AS null_count, min(CAST("y2017" AS DOUBLE)) FILTER (WHERE isfinite(CAST("y2017" AS DOUBLE))) AS num_min, max(CAST("y2017" AS DOUBLE)) FILTER (WHERE isfinite(CAST("y2017" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM school_enrollment
  UNION ALL SELECT 'school_enrollment' AS table_name, 'y2018' AS col_name, 14 AS ordinal, 'int' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("y2018") AS BIGINT) AS null_count, min(CAST("y2018" AS DOUBLE)) FILTER (WHERE isfinite(CAST("y2018" AS DOUBLE))) AS num_min, max(CAST("y2018" AS DOUBLE)) FILTER (WHERE isfinite(CAST("y2018" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM school_enrollment
  UNION ALL SELECT 'school_enrollment' AS table_name, 'y2019' AS col_name, 15 AS ordinal, 'int' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("y2019") AS BIGINT) AS null_count, min(CAST("y2019" AS DOUBLE)) FILTER (WHERE isfinite(CAST("y2019" AS DOUBLE))) AS num_min, max(CAST("y2019" AS DOUBLE)) FILTER (WHERE isfinite(CAST("y2019" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM school_enrollment
  UNION ALL SELECT 'school_enrollment' AS table_name, 'y2020' AS col_name, 16 AS ordinal, 'int' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("y2020") AS BIGINT) AS null_count, min(CAST("y2020" AS DOUBLE)) FILTER (WHERE isfinite(CAST("y2020" AS DOUBLE))) AS num_min, max(CAST("y2020" AS DOUBLE)) FILTER (WHERE isfinite(CAST("y2020" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM school_enrollment
  UNION ALL SELECT 'school_enrollment' AS table_name, 'pct_female' AS col_name, 17 AS ordinal, 'double' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("pct_female") AS BIGINT) AS null_count, min(CAST("pct_female" AS DOUBLE)) FILTER (WHERE isfinite(CAST("pct_female" AS DOUBLE))) AS num_min, max(CAST("pct_female" AS DOUBLE)) FILTER (WHERE isfinite(CAST("pct_female" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM school_enrollment
  UNION ALL SELECT 'school_enrollment' AS table_name, 'is_charter' AS col_name, 18 AS ordinal, 'boolean' AS data_type, 'boolean' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("is_charter") AS BIGINT) AS null_count, min(CAST("is_charter" AS DOUBLE)) FILTER (WHERE isfinite(CAST("is_charter" AS DOUBLE))) AS num_min, max(CAST("is_charter" AS DOUBLE)) FILTER (WHERE isfinite(CAST("is_charter" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM school_enrollment
  UNION ALL SELECT 'place_names' AS table_name, 'City' AS col_name, 1 AS ordinal, 'string' AS data_type, 'string' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("City") AS BIGINT) AS null_count, CAST(NULL AS DOUBLE) AS num_min, CAST(NULL AS DOUBLE) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM place_names
  UNION ALL SELECT 'place_names' AS table_name, 'State_short' AS col_name, 2 AS ordinal, 'string' AS data_type, 'string' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("State_short") AS BIGINT) AS null_count, CAST(NULL AS DOUBLE) AS num_min, CAST(NULL AS DOUBLE) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM place_names
  UNION ALL SELECT 'place_names' AS table_name, 'State_full' AS col_name, 3 AS ordinal, 'string' AS data_type, 'string' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("State_full") AS BIGINT) AS null_count, CAST(NULL AS DOUBLE) AS num_min, CAST(NULL AS DOUBLE) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM place_names
  UNION ALL SELECT 'place_names' AS table_name, 'County' AS col_name, 4 AS ordinal, 'string' AS data_type, 'string' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("County") AS BIGINT) AS null_count, CAST(NULL AS DOUBLE) AS num_min, CAST(NULL AS DOUBLE) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM place_names
  UNION ALL SELECT 'name_lexicon' AS table_name, 'token' AS col_name, 1 AS ordinal, 'string' AS data_type, 'string' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("token") AS BIGINT) AS null_count, CAST(NULL AS DOUBLE) AS num_min, CAST(NULL AS DOUBLE) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM name_lexicon
  UNION ALL SELECT 'name_lexicon' AS table_name, 'sense_rank' AS col_name, 2 AS ordinal, 'int' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("sense_rank") AS BIGINT) AS null_count, min(CAST("sense_rank" AS DOUBLE)) FILTER (WHERE isfinite(CAST("sense_rank" AS DOUBLE))) AS num_min, max(CAST("sense_rank" AS DOUBLE)) FILTER (WHERE isfinite(CAST("sense_rank" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM name_lexicon
  UNION ALL SELECT 'name_lexicon' AS table_name, 'sense_id' AS col_name, 3 AS ordinal, 'string' AS data_type, 'string' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("sense_id") AS BIGINT) AS null_count, CAST(NULL AS DOUBLE) AS num_min, CAST(NULL AS DOUBLE) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM name_lexicon
  UNION ALL SELECT 'dataset_catalog' AS table_name, 'dataset_id' AS col_name, 1 AS ordinal, 'string' AS data_type, 'string' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("dataset_id") AS BIGINT) AS null_count, CAST(NULL AS DOUBLE) AS num_min, CAST(NULL AS DOUBLE) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM dataset_catalog
  UNION ALL SELECT 'dataset_catalog' AS table_name, 'table_name' AS col_name, 2 AS ordinal, 'string' AS data_type, 'string' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("table_name") AS BIGINT) AS null_count, CAST(NULL AS DOUBLE) AS num_min, CAST(NULL AS DOUBLE) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM dataset_catalog
  UNION ALL SELECT 'dataset_catalog' AS table_name, 'title' AS col_name, 3 AS ordinal, 'string' AS data_type, 'string' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("title") AS BIGINT) AS null_count, CAST(NULL AS DOUBLE) AS num_min, CAST(NULL AS DOUBLE) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM dataset_catalog
  UNION ALL SELECT 'dataset_catalog' AS table_name, 'agency' AS col_name, 4 AS ordinal, 'string' AS data_type, 'string' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("agency") AS BIGINT) AS null_count, CAST(NULL AS DOUBLE) AS num_min, CAST(NULL AS DOUBLE) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM dataset_catalog
  UNION ALL SELECT 'dataset_catalog' AS table_name, 'category' AS col_name, 5 AS ordinal, 'string' AS data_type, 'string' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("category") AS BIGINT) AS null_count, CAST(NULL AS DOUBLE) AS num_min, CAST(NULL AS DOUBLE) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM dataset_catalog
  UNION ALL SELECT 'dataset_catalog' AS table_name, 'updated_at' AS col_name, 6 AS ordinal, 'timestamp_ntz' AS data_type, 'time' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("updated_at") AS BIGINT) AS null_count, CAST(NULL AS DOUBLE) AS num_min, CAST(NULL AS DOUBLE) AS num_max, min(CAST("updated_at" AS TIMESTAMP)) AS time_min, max(CAST("updated_at" AS TIMESTAMP)) AS time_max FROM dataset_catalog
  UNION ALL SELECT 'dataset_catalog' AS table_name, 'status' AS col_name, 7 AS ordinal, 'string' AS data_type, 'string' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("status") AS BIGINT) AS null_count, CAST(NULL AS DOUBLE) AS num_min, CAST(NULL AS DOUBLE) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM dataset_catalog
)
SELECT table_name, col_name, ordinal, data_type, kind, row_count, null_count, num_min, num_max, time_min, time_max FROM stats
