-- NULL count of every column of open_violations and service_requests.
WITH stats AS (
  SELECT 'open_violations' AS table_name, 'summons_number' AS col_name, 1 AS ordinal, 'bigint' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("summons_number") AS BIGINT) AS null_count, min(CAST("summons_number" AS DOUBLE)) FILTER (WHERE isfinite(CAST("summons_number" AS DOUBLE))) AS num_min, max(CAST("summons_number" AS DOUBLE)) FILTER (WHERE isfinite(CAST("summons_number" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM open_violations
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
)
SELECT table_name, col_name, null_count FROM stats
