-- Distinct non-NULL counts of every scalar column and whether it could be a key.
WITH d AS (
  SELECT 'parking_tickets' AS table_name, 'summons_number' AS col_name, 'numeric' AS kind, CAST(count(DISTINCT "summons_number") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("summons_number") AS BIGINT) AS null_count FROM parking_tickets
  UNION ALL SELECT 'parking_tickets' AS table_name, 'plate_id' AS col_name, 'string' AS kind, CAST(count(DISTINCT "plate_id") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("plate_id") AS BIGINT) AS null_count FROM parking_tickets
  UNION ALL SELECT 'parking_tickets' AS table_name, 'registration_state' AS col_name, 'string' AS kind, CAST(count(DISTINCT "registration_state") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("registration_state") AS BIGINT) AS null_count FROM parking_tickets
  UNION ALL SELECT 'parking_tickets' AS table_name, 'plate_type' AS col_name, 'string' AS kind, CAST(count(DISTINCT "plate_type") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("plate_type") AS BIGINT) AS null_count FROM parking_tickets
  UNION ALL SELECT 'parking_tickets' AS table_name, 'issue_date' AS col_name, 'time' AS kind, CAST(count(DISTINCT "issue_date") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("issue_date") AS BIGINT) AS null_count FROM parking_tickets
  UNION ALL SELECT 'parking_tickets' AS table_name, 'violation_code' AS col_name, 'numeric' AS kind, CAST(count(DISTINCT "violation_code") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("violation_code") AS BIGINT) AS null_count FROM parking_tickets
  UNION ALL SELECT 'parking_tickets' AS table_name, 'vehicle_body_type' AS col_name, 'string' AS kind, CAST(count(DISTINCT "vehicle_body_type") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("vehicle_body_type") AS BIGINT) AS null_count FROM parking_tickets
  UNION ALL SELECT 'parking_tickets' AS table_name, 'vehicle_make' AS col_name, 'string' AS kind, CAST(count(DISTINCT "vehicle_make") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("vehicle_make") AS BIGINT) AS null_count FROM parking_tickets
  UNION ALL SELECT 'parking_tickets' AS table_name, 'issuing_agency' AS col_name, 'string' AS kind, CAST(count(DISTINCT "issuing_agency") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("issuing_agency") AS BIGINT) AS null_count FROM parking_tickets
  UNION ALL SELECT 'parking_tickets' AS table_name, 'street_code1' AS col_name, 'numeric' AS kind, CAST(count(DISTINCT "street_code1") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("street_code1") AS BIGINT) AS null_count FROM parking_tickets
  UNION ALL SELECT 'parking_tickets' AS table_name, 'vehicle_expiration_date' AS col_name, 'numeric' AS kind, CAST(count(DISTINCT "vehicle_expiration_date") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("vehicle_expiration_date") AS BIGINT) AS null_count FROM parking_tickets
  UNION ALL SELECT 'parking_tickets' AS table_name, 'violation_location' AS col_name, 'numeric' AS kind, CAST(count(DISTINCT "violation_location") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("violation_location") AS BIGINT) AS null_count FROM parking_tickets
  UNION ALL SELECT 'parking_tickets' AS table_name, 'violation_precinct' AS col_name, 'numeric' AS kind, CAST(count(DISTINCT "violation_precinct") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("violation_precinct") AS BIGINT) AS null_count FROM parking_tickets
  UNION ALL SELECT 'parking_tickets' AS table_name, 'violation_time' AS col_name, 'string' AS kind, CAST(count(DISTINCT "violation_time") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("violation_time") AS BIGINT) AS null_count FROM parking_tickets
  UNION ALL SELECT 'parking_tickets' AS table_name, 'violation_county' AS col_name, 'string' AS kind, CAST(count(DISTINCT "violation_county") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("violation_county") AS BIGINT) AS null_count FROM parking_tickets
  UNION ALL SELECT 'parking_tickets' AS table_name, 'house_number' AS col_name, 'string' AS kind, CAST(count(DISTINCT "house_number") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("house_number") AS BIGINT) AS null_count FROM parking_tickets
  UNION ALL SELECT 'parking_tickets' AS table_name, 'street_name' AS col_name, 'string' AS kind, CAST(count(DISTINCT "street_name") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("street_name") AS BIGINT) AS null_count FROM parking_tickets
  UNION ALL SELECT 'parking_tickets' AS table_name, 'vehicle_color' AS col_name, 'string' AS kind, CAST(count(DISTINCT "vehicle_color") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("vehicle_color") AS BIGINT) AS null_count FROM parking_tickets
  UNION ALL SELECT 'parking_tickets' AS table_name, 'vehicle_year' AS col_name, 'numeric' AS kind, CAST(count(DISTINCT "vehicle_year") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("vehicle_year") AS BIGINT) AS null_count FROM parking_tickets
  UNION ALL SELECT 'parking_tickets' AS table_name, 'unregistered_vehicle' AS col_name, 'boolean' AS kind, CAST(count(DISTINCT "unregistered_vehicle") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("unregistered_vehicle") AS BIGINT) AS null_count FROM parking_tickets
  UNION ALL SELECT 'parking_tickets' AS table_name, 'violation_description' AS col_name, 'string' AS kind, CAST(count(DISTINCT "violation_description") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("violation_description") AS BIGINT) AS null_count FROM parking_tickets
  UNION ALL SELECT 'open_violations' AS table_name, 'summons_number' AS col_name, 'numeric' AS kind, CAST(count(DISTINCT "summons_number") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("summons_number") AS BIGINT) AS null_count FROM open_violations
  UNION ALL SELECT 'open_violations' AS table_name, 'plate' AS col_name, 'string' AS kind, CAST(count(DISTINCT "plate") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("plate") AS BIGINT) AS null_count FROM open_violations
  UNION ALL SELECT 'open_violations' AS table_name, 'state' AS col_name, 'string' AS kind, CAST(count(DISTINCT "state") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("state") AS BIGINT) AS null_count FROM open_violations
  UNION ALL SELECT 'open_violations' AS table_name, 'license_type' AS col_name, 'string' AS kind, CAST(count(DISTINCT "license_type") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("license_type") AS BIGINT) AS null_count FROM open_violations
  UNION ALL SELECT 'open_violations' AS table_name, 'issue_date' AS col_name, 'string' AS kind, CAST(count(DISTINCT "issue_date") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("issue_date") AS BIGINT) AS null_count FROM open_violations
  UNION ALL SELECT 'open_violations' AS table_name, 'violation_time' AS col_name, 'string' AS kind, CAST(count(DISTINCT "violation_time") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("violation_time") AS BIGINT) AS null_count FROM open_violations
  UNION ALL SELECT 'open_violations' AS table_name, 'violation' AS col_name, 'string' AS kind, CAST(count(DISTINCT "violation") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("violation") AS BIGINT) AS null_count FROM open_violations
  UNION ALL SELECT 'open_violations' AS table_name, 'fine_amount' AS col_name, 'numeric' AS kind, CAST(count(DISTINCT "fine_amount") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("fine_amount") AS BIGINT) AS null_count FROM open_violations
  UNION ALL SELECT 'open_violations' AS table_name, 'penalty_amount' AS col_name, 'numeric' AS kind, CAST(count(DISTINCT "penalty_amount") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("penalty_amount") AS BIGINT) AS null_count FROM open_violations
  UNION ALL SELECT 'open_violations' AS table_name, 'interest_amount' AS col_name, 'numeric' AS kind, CAST(count(DISTINCT "interest_amount") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("interest_amount") AS BIGINT) AS null_count FROM open_violations
  UNION ALL SELECT 'open_violations' AS table_name, 'reduction_amount' AS col_name, 'numeric' AS kind, CAST(count(DISTINCT "reduction_amount") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("reduction_amount") AS BIGINT) AS null_count FROM open_violations
  UNION ALL SELECT 'open_violations' AS table_name, 'payment_amount' AS col_name, 'numeric' AS kind, CAST(count(DISTINCT "payment_amount") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("payment_amount") AS BIGINT) AS null_count FROM open_violations
  UNION ALL SELECT 'open_violations' AS table_name, 'amount_due' AS col_name, 'numeric' AS kind, CAST(count(DISTINCT "amount_due") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("amount_due") AS BIGINT) AS null_count FROM open_violations
  UNION ALL SELECT 'open_violations' AS table_name, 'precinct' AS col_name, 'numeric' AS kind, CAST(count(DISTINCT "precinct") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("precinct") AS BIGINT) AS null_count FROM open_violations
  UNION ALL SELECT 'open_violations' AS table_name, 'county' AS col_name, 'string' AS kind, CAST(count(DISTINCT "county") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("county") AS BIGINT) AS null_count FROM open_violations
  UNION ALL SELECT 'open_violations' AS table_name, 'issuing_agency' AS col_name, 'string' AS kind, CAST(count(DISTINCT "issuing_agency") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("issuing_agency") AS BIGINT) AS null_count FROM open_violations
  UNION ALL SELECT 'open_violations' AS table_name, 'violation_status' AS col_name, 'string' AS kind, CAST(count(DISTINCT "violation_status") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("violation_status") AS BIGINT) AS null_count FROM open_violations
  UNION ALL SELECT 'open_violations' AS table_name, 'judgment_entry_date' AS col_name, 'string' AS kind, CAST(count(DISTINCT "judgment_entry_date") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("judgment_entry_date") AS BIGINT) AS null_count FROM open_violations
  UNION ALL SELECT 'open_violations' AS table_name, 'paid' AS col_name, 'boolean' AS kind, CAST(count(DISTINCT "paid") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("paid") AS BIGINT) AS null_count FROM open_violations
  UNION ALL SELECT 'service_requests' AS table_name, 'unique_key' AS col_name, 'numeric' AS kind, CAST(count(DISTINCT "unique_key") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("unique_key") AS BIGINT) AS null_count FROM service_requests
  UNION ALL SELECT 'service_requests' AS table_name, 'created_date' AS col_name, 'time' AS kind, CAST(count(DISTINCT "created_date") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("created_date") AS BIGINT) AS null_count FROM service_requests
  UNION ALL SELECT 'service_requests' AS table_name, 'closed_date' AS col_name, 'time' AS kind, CAST(count(DISTINCT "closed_date") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("closed_date") AS BIGINT) AS null_count FROM service_requests
  UNION ALL SELECT 'service_requests' AS table_name, 'agency' AS col_name, 'string' AS kind, CAST(count(DISTINCT "agency") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("agency") AS BIGINT) AS null_count FROM service_requests
  UNION ALL SELECT 'service_requests' AS table_name, 'complaint_type' AS col_name, 'string' AS kind, CAST(count(DISTINCT "complaint_type") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("complaint_type") AS BIGINT) AS null_count FROM service_requests
  UNION ALL SELECT 'service_requests' AS table_name, 'descriptor' AS col_name, 'string' AS kind, CAST(count(DISTINCT "descriptor") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("descriptor") AS BIGINT) AS null_count FROM service_requests
  UNION ALL SELECT 'service_requests' AS table_name, 'location_type' AS col_name, 'string' AS kind, CAST(count(DISTINCT "location_type") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("location_type") AS BIGINT) AS null_count FROM service_requests
  UNION ALL SELECT 'service_requests' AS table_name, 'incident_zip' AS col_name, 'string' AS kind, CAST(count(DISTINCT "incident_zip") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("incident_zip") AS BIGINT) AS null_count FROM service_requests
  UNION ALL SELECT 'service_requests' AS table_name, 'city' AS col_name, 'string' AS kind, CAST(count(DISTINCT "city") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("city") AS BIGINT) AS null_count FROM service_requests
  UNION ALL SELECT 'service_requests' AS table_name, 'borough' AS col_name, 'string' AS kind, CAST(count(DISTINCT "borough") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("borough") AS BIGINT) AS null_count FROM service_requests
  UNION ALL SELECT 'service_requests' AS table_name, 'latitude' AS col_name, 'numeric' AS kind, CAST(count(DISTINCT "latitude") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("latitude") AS BIGINT) AS null_count FROM service_requests
  UNION ALL SELECT 'service_requests' AS table_name, 'longitude' AS col_name, 'numeric' AS kind, CAST(count(DISTINCT "longitude") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("longitude") AS BIGINT) AS null_count FROM service_requests
  UNION ALL SELECT 'service_requests' AS table_name, 'resolution_description' AS col_name, 'string' AS kind, CAST(count(DISTINCT "resolution_description") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("resolution_description") AS BIGINT) AS null_count FROM service_requests
  UNION ALL SELECT 'service_requests' AS table_name, 'status' AS col_name, 'string' AS kind, CAST(count(DISTINCT "status") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("status") AS BIGINT) AS null_count FROM service_requests
  UNION ALL SELECT 'restaurant_inspections' AS table_name, 'camis' AS col_name, 'numeric' AS kind, CAST(count(DISTINCT "camis") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("camis") AS BIGINT) AS null_count FROM restaurant_inspections
  UNION ALL SELECT 'restaurant_inspections' AS table_name, 'dba' AS col_name, 'string' AS kind, CAST(count(DISTINCT "dba") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("dba") AS BIGINT) AS null_count FROM restaurant_inspections
  UNION ALL SELECT 'restaurant_inspections' AS table_name, 'boro' AS col_name, 'string' AS kind, CAST(count(DISTINCT "boro") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("boro") AS BIGINT) AS null_count FROM restaurant_inspections
  UNION ALL SELECT 'restaurant_inspections' AS table_name, 'building' AS col_name, 'string' AS kind, CAST(count(DISTINCT "building") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("building") AS BIGINT) AS null_count FROM restaurant_inspections
  UNION ALL SELECT 'restaurant_inspections' AS table_name, 'street' AS col_name, 'string' AS kind, CAST(count(DISTINCT "street") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("street") AS BIGINT) AS null_count FROM restaurant_inspections
  UNION ALL SELECT 'restaurant_inspections' AS table_name, 'zipcode' AS col_name, 'numeric' AS kind, CAST(count(DISTINCT "zipcode") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("zipcode") AS BIGINT) AS null_count FROM restaurant_inspections
  UNION ALL SELECT 'restaurant_inspections' AS table_name, 'phone' AS col_name, 'string' AS kind, CAST(count(DISTINCT "phone") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("phone") AS BIGINT) AS null_count FROM restaurant_inspections
  UNION ALL SELECT 'restaurant_inspections' AS table_name, 'cuisine_description' AS col_name, 'string' AS kind, CAST(count(DISTINCT "cuisine_description") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("cuisine_description") AS BIGINT) AS null_count FROM restaurant_inspections
  UNION ALL SELECT 'restaurant_inspections' AS table_name, 'inspection_date' AS col_name, 'time' AS kind, CAST(count(DISTINCT "inspection_date") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("inspection_date") AS BIGINT) AS null_count FROM restaurant_inspections
  UNION ALL SELECT 'restaurant_inspections' AS table_name, 'action' AS col_name, 'string' AS kind, CAST(count(DISTINCT "action") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("action") AS BIGINT) AS null_count FROM restaurant_inspections
  UNION ALL SELECT 'restaurant_inspections' AS table_name, 'violation_code' AS col_name, 'string' AS kind, CAST(count(DISTINCT "violation_code") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("violation_code") AS BIGINT) AS null_count FROM restaurant_inspections
  UNION ALL SELECT 'restaurant_inspections' AS table_name, 'violation_description' AS col_name, 'string' AS kind, CAST(count(DISTINCT "violation_description") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("violation_description") AS BIGINT) AS null_count FROM restaurant_inspections
  UNION ALL SELECT 'restaurant_inspections' AS table_name, 'critical_flag' AS col_name, 'string' AS kind, CAST(count(DISTINCT "critical_flag") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("critical_flag") AS BIGINT) AS null_count FROM restaurant_inspections
  UNION ALL SELECT 'restaurant_inspections' AS table_name, 'score' AS col_name, 'numeric' AS kind, CAST(count(DISTINCT "score") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("score") AS BIGINT) AS null_count FROM restaurant_inspections
  UNION ALL SELECT 'restaurant_inspections' AS table_name, 'grade' AS col_name, 'string' AS kind, CAST(count(DISTINCT "grade") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("grade") AS BIGINT) AS null_count FROM restaurant_inspections
  UNION ALL SELECT 'restaurant_inspections' AS table_name, 'record_date' AS col_name, 'time' AS kind, CAST(count(DISTINCT "record_date") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("record_date") AS BIGINT) AS null_count FROM restaurant_inspections
  UNION ALL SELECT 'restaurant_inspections' AS table_name, 'latitude' AS col_name, 'numeric' AS kind, CAST(count(DISTINCT "latitude") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("latitude") AS BIGINT) AS null_count FROM restaurant_inspections
  UNION ALL SELECT 'restaurant_inspections' AS table_name, 'longitude' AS col_name, 'numeric' AS kind, CAST(count(DISTINCT "longitude") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("longitude") AS BIGINT) AS null_count FROM restaurant_inspections
  UNION ALL SELECT 'restaurant_inspections' AS table_name, 'bbl' AS col_name, 'numeric' AS kind, CAST(count(DISTINCT "bbl") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("bbl") AS BIGINT) AS null_count FROM restaurant_inspections
  UNION ALL SELECT 'school_enrollment' AS table_name, 'dbn' AS col_name, 'string' AS kind, CAST(count(DISTINCT "dbn") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("dbn") AS BIGINT) AS null_count FROM school_enrollment
  UNION ALL SELECT 'school_enrollment' AS table_name, 'school_name' AS col_name, 'string' AS kind, CAST(count(DISTINCT "school_name") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("school_name") AS BIGINT) AS null_count FROM school_enrollment
  UNION ALL SELECT 'school_enrollment' AS table_name, 'grade' AS col_name, 'string' AS kind, CAST(count(DISTINCT "grade") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("grade") AS BIGINT) AS null_count FROM school_enrollment
  UNION ALL SELECT 'school_enrollment' AS table_name, 'y2008' AS col_name, 'numeric' AS kind, CAST(count(DISTINCT "y2008") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("y2008") AS BIGINT) AS null_count FROM school_enrollment
  UNION ALL SELECT 'school_enrollment' AS table_name, 'y2009' AS col_name, 'numeric' AS kind, CAST(count(DISTINCT "y2009") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("y2009") AS BIGINT) AS null_count FROM school_enrollment
  UNION ALL SELECT 'school_enrollment' AS table_name, 'y2010' AS col_name, 'numeric' AS kind, CAST(count(DISTINCT "y2010") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("y2010") AS BIGINT) AS null_count FROM school_enrollment
  UNION ALL SELECT 'school_enrollment' AS table_name, 'y2011' AS col_name, 'numeric' AS kind, CAST(count(DISTINCT "y2011") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("y2011") AS BIGINT) AS null_count FROM school_enrollment
  UNION ALL SELECT 'school_enrollment' AS table_name, 'y2012' AS col_name, 'numeric' AS kind, CAST(count(DISTINCT "y2012") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("y2012") AS BIGINT) AS null_count FROM school_enrollment
  UNION ALL SELECT 'school_enrollment' AS table_name, 'y2013' AS col_name, 'numeric' AS kind, CAST(count(DISTINCT "y2013") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("y2013") AS BIGINT) AS null_count FROM school_enrollment
  UNION ALL SELECT 'school_enrollment' AS table_name, 'y2014' AS col_name, 'numeric' AS kind, CAST(count(DISTINCT "y2014") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("y2014") AS BIGINT) AS null_count FROM school_enrollment
  UNION ALL SELECT 'school_enrollment' AS table_name, 'y2015' AS col_name, 'numeric' AS kind, CAST(count(DISTINCT "y2015") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("y2015") AS BIGINT) AS null_count FROM school_enrollment
  UNION ALL SELECT 'school_enrollment' AS table_name, 'y2016' AS col_name, 'numeric' AS kind, CAST(count(DISTINCT "y2016") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("y2016") AS BIGINT) AS null_count FROM school_enrollment
  UNION ALL SELECT 'school_enrollment' AS table_name, 'y2017' AS col_name, 'numeric' AS kind, CAST(count(DISTINCT "y2017") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("y2017") AS BIGINT) AS null_count FROM school_enrollment
  UNION ALL SELECT 'school_enrollment' AS table_name, 'y2018' AS col_name, 'numeric' AS kind, CAST(count(DISTINCT "y2018") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("y2018") AS BIGINT) AS null_count FROM school_enrollment
  UNION ALL SELECT 'school_enrollment' AS table_name, 'y2019' AS col_name, 'numeric' AS kind, CAST(count(DISTINCT "y2019") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("y2019") AS BIGINT) AS null_count FROM school_enrollment
  UNION ALL SELECT 'school_enrollment' AS table_name, 'y2020' AS col_name, 'numeric' AS kind, CAST(count(DISTINCT "y2020") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("y2020") AS BIGINT) AS null_count FROM school_enrollment
  UNION ALL SELECT 'school_enrollment' AS table_name, 'pct_female' AS col_name, 'numeric' AS kind, CAST(count(DISTINCT "pct_female") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("pct_female") AS BIGINT) AS null_count FROM school_enrollment
  UNION ALL SELECT 'school_enrollment' AS table_name, 'is_charter' AS col_name, 'boolean' AS kind, CAST(count(DISTINCT "is_charter") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("is_charter") AS BIGINT) AS null_count FROM school_enrollment
  UNION ALL SELECT 'place_names' AS table_name, 'City' AS col_name, 'string' AS kind, CAST(count(DISTINCT "City") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("City") AS BIGINT) AS null_count FROM place_names
  UNION ALL SELECT 'place_names' AS table_name, 'State_short' AS col_name, 'string' AS kind, CAST(count(DISTINCT "State_short") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("State_short") AS BIGINT) AS null_count FROM place_names
  UNION ALL SELECT 'place_names' AS table_name, 'State_full' AS col_name, 'string' AS kind, CAST(count(DISTINCT "State_full") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("State_full") AS BIGINT) AS null_count FROM place_names
  UNION ALL SELECT 'place_names' AS table_name, 'County' AS col_name, 'string' AS kind, CAST(count(DISTINCT "County") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("County") AS BIGINT) AS null_count FROM place_names
  UNION ALL SELECT 'name_lexicon' AS table_name, 'token' AS col_name, 'string' AS kind, CAST(count(DISTINCT "token") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("token") AS BIGINT) AS null_count FROM name_lexicon
  UNION ALL SELECT 'name_lexicon' AS table_name, 'sense_rank' AS col_name, 'numeric' AS kind, CAST(count(DISTINCT "sense_rank") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("sense_rank") AS BIGINT) AS null_count FROM name_lexicon
  UNION ALL SELECT 'name_lexicon' AS table_name, 'sense_id' AS col_name, 'string' AS kind, CAST(count(DISTINCT "sense_id") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("sense_id") AS BIGINT) AS null_count FROM name_lexicon
  UNION ALL SELECT 'dataset_catalog' AS table_name, 'dataset_id' AS col_name, 'string' AS kind, CAST(count(DISTINCT "dataset_id") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("dataset_id") AS BIGINT) AS null_count FROM dataset_catalog
  UNION ALL SELECT 'dataset_catalog' AS table_name, 'table_name' AS col_name, 'string' AS kind, CAST(count(DISTINCT "table_name") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("table_name") AS BIGINT) AS null_count FROM dataset_catalog
  UNION ALL SELECT 'dataset_catalog' AS table_name, 'title' AS col_name, 'string' AS kind, CAST(count(DISTINCT "title") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("title") AS BIGINT) AS null_count FROM dataset_catalog
  UNION ALL SELECT 'dataset_catalog' AS table_name, 'agency' AS col_name, 'string' AS kind, CAST(count(DISTINCT "agency") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("agency") AS BIGINT) AS null_count FROM dataset_catalog
  UNION ALL SELECT 'dataset_catalog' AS table_name, 'category' AS col_name, 'string' AS kind, CAST(count(DISTINCT "category") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("category") AS BIGINT) AS null_count FROM dataset_catalog
  UNION ALL SELECT 'dataset_catalog' AS table_name, 'updated_at' AS col_name, 'time' AS kind, CAST(count(DISTINCT "updated_at") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("updated_at") AS BIGINT) AS null_count FROM dataset_catalog
  UNION ALL SELECT 'dataset_catalog' AS table_name, 'status' AS col_name, 'string' AS kind, CAST(count(DISTINCT "status") AS BIGINT) AS distinct_count, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("status") AS BIGINT) AS null_count FROM dataset_catalog
)
SELECT table_name, col_name, distinct_count, row_count, null_count = 0 AND distinct_count = row_count AS is_key FROM d
