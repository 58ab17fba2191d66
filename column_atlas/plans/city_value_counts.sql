-- Exact value counts of every string column of the eight city tables.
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
  UNION ALL SELECT 'open_violations' AS table_name, 'plate' AS col_name, CAST("plate" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM open_violations GROUP BY 3
  UNION ALL SELECT 'open_violations' AS table_name, 'state' AS col_name, CAST("state" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM open_violations GROUP BY 3
  UNION ALL SELECT 'open_violations' AS table_name, 'license_type' AS col_name, CAST("license_type" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM open_violations GROUP BY 3
  UNION ALL SELECT 'open_violations' AS table_name, 'issue_date' AS col_name, CAST("issue_date" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM open_violations GROUP BY 3
  UNION ALL SELECT 'open_violations' AS table_name, 'violation_time' AS col_name, CAST("violation_time" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM open_violations GROUP BY 3
  UNION ALL SELECT 'open_violations' AS table_name, 'violation' AS col_name, CAST("violation" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM open_violations GROUP BY 3
  UNION ALL SELECT 'open_violations' AS table_name, 'county' AS col_name, CAST("county" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM open_violations GROUP BY 3
  UNION ALL SELECT 'open_violations' AS table_name, 'issuing_agency' AS col_name, CAST("issuing_agency" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM open_violations GROUP BY 3
  UNION ALL SELECT 'open_violations' AS table_name, 'violation_status' AS col_name, CAST("violation_status" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM open_violations GROUP BY 3
  UNION ALL SELECT 'open_violations' AS table_name, 'judgment_entry_date' AS col_name, CAST("judgment_entry_date" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM open_violations GROUP BY 3
  UNION ALL SELECT 'service_requests' AS table_name, 'agency' AS col_name, CAST("agency" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM service_requests GROUP BY 3
  UNION ALL SELECT 'service_requests' AS table_name, 'complaint_type' AS col_name, CAST("complaint_type" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM service_requests GROUP BY 3
  UNION ALL SELECT 'service_requests' AS table_name, 'descriptor' AS col_name, CAST("descriptor" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM service_requests GROUP BY 3
  UNION ALL SELECT 'service_requests' AS table_name, 'location_type' AS col_name, CAST("location_type" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM service_requests GROUP BY 3
  UNION ALL SELECT 'service_requests' AS table_name, 'incident_zip' AS col_name, CAST("incident_zip" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM service_requests GROUP BY 3
  UNION ALL SELECT 'service_requests' AS table_name, 'city' AS col_name, CAST("city" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM service_requests GROUP BY 3
  UNION ALL SELECT 'service_requests' AS table_name, 'borough' AS col_name, CAST("borough" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM service_requests GROUP BY 3
  UNION ALL SELECT 'service_requests' AS table_name, 'resolution_description' AS col_name, CAST("resolution_description" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM service_requests GROUP BY 3
  UNION ALL SELECT 'service_requests' AS table_name, 'status' AS col_name, CAST("status" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM service_requests GROUP BY 3
  UNION ALL SELECT 'restaurant_inspections' AS table_name, 'dba' AS col_name, CAST("dba" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM restaurant_inspections GROUP BY 3
  UNION ALL SELECT 'restaurant_inspections' AS table_name, 'boro' AS col_name, CAST("boro" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM restaurant_inspections GROUP BY 3
  UNION ALL SELECT 'restaurant_inspections' AS table_name, 'building' AS col_name, CAST("building" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM restaurant_inspections GROUP BY 3
  UNION ALL SELECT 'restaurant_inspections' AS table_name, 'street' AS col_name, CAST("street" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM restaurant_inspections GROUP BY 3
  UNION ALL SELECT 'restaurant_inspections' AS table_name, 'phone' AS col_name, CAST("phone" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM restaurant_inspections GROUP BY 3
  UNION ALL SELECT 'restaurant_inspections' AS table_name, 'cuisine_description' AS col_name, CAST("cuisine_description" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM restaurant_inspections GROUP BY 3
  UNION ALL SELECT 'restaurant_inspections' AS table_name, 'action' AS col_name, CAST("action" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM restaurant_inspections GROUP BY 3
  UNION ALL SELECT 'restaurant_inspections' AS table_name, 'violation_code' AS col_name, CAST("violation_code" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM restaurant_inspections GROUP BY 3
  UNION ALL SELECT 'restaurant_inspections' AS table_name, 'violation_description' AS col_name, CAST("violation_description" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM restaurant_inspections GROUP BY 3
  UNION ALL SELECT 'restaurant_inspections' AS table_name, 'critical_flag' AS col_name, CAST("critical_flag" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM restaurant_inspections GROUP BY 3
  UNION ALL SELECT 'restaurant_inspections' AS table_name, 'grade' AS col_name, CAST("grade" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM restaurant_inspections GROUP BY 3
  UNION ALL SELECT 'school_enrollment' AS table_name, 'dbn' AS col_name, CAST("dbn" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM school_enrollment GROUP BY 3
  UNION ALL SELECT 'school_enrollment' AS table_name, 'school_name' AS col_name, CAST("school_name" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM school_enrollment GROUP BY 3
  UNION ALL SELECT 'school_enrollment' AS table_name, 'grade' AS col_name, CAST("grade" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM school_enrollment GROUP BY 3
  UNION ALL SELECT 'place_names' AS table_name, 'City' AS col_name, CAST("City" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM place_names GROUP BY 3
  UNION ALL SELECT 'place_names' AS table_name, 'State_short' AS col_name, CAST("State_short" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM place_names GROUP BY 3
  UNION ALL SELECT 'place_names' AS table_name, 'State_full' AS col_name, CAST("State_full" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM place_names GROUP BY 3
  UNION ALL SELECT 'place_names' AS table_name, 'County' AS col_name, CAST("County" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM place_names GROUP BY 3
  UNION ALL SELECT 'name_lexicon' AS table_name, 'token' AS col_name, CAST("token" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM name_lexicon GROUP BY 3
  UNION ALL SELECT 'name_lexicon' AS table_name, 'sense_id' AS col_name, CAST("sense_id" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM name_lexicon GROUP BY 3
  UNION ALL SELECT 'dataset_catalog' AS table_name, 'dataset_id' AS col_name, CAST("dataset_id" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM dataset_catalog GROUP BY 3
  UNION ALL SELECT 'dataset_catalog' AS table_name, 'table_name' AS col_name, CAST("table_name" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM dataset_catalog GROUP BY 3
  UNION ALL SELECT 'dataset_catalog' AS table_name, 'title' AS col_name, CAST("title" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM dataset_catalog GROUP BY 3
  UNION ALL SELECT 'dataset_catalog' AS table_name, 'agency' AS col_name, CAST("agency" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM dataset_catalog GROUP BY 3
  UNION ALL SELECT 'dataset_catalog' AS table_name, 'category' AS col_name, CAST("category" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM dataset_catalog GROUP BY 3
  UNION ALL SELECT 'dataset_catalog' AS table_name, 'status' AS col_name, CAST("status" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM dataset_catalog GROUP BY 3
)
SELECT * FROM vc
