-- Bounds of six named numeric columns.
WITH stats AS (
  SELECT 'parking_tickets' AS table_name, 'summons_number' AS col_name, 1 AS ordinal, 'bigint' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("summons_number") AS BIGINT) AS null_count, min(CAST("summons_number" AS DOUBLE)) FILTER (WHERE isfinite(CAST("summons_number" AS DOUBLE))) AS num_min, max(CAST("summons_number" AS DOUBLE)) FILTER (WHERE isfinite(CAST("summons_number" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM parking_tickets
  UNION ALL SELECT 'parking_tickets' AS table_name, 'violation_code' AS col_name, 6 AS ordinal, 'int' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("violation_code") AS BIGINT) AS null_count, min(CAST("violation_code" AS DOUBLE)) FILTER (WHERE isfinite(CAST("violation_code" AS DOUBLE))) AS num_min, max(CAST("violation_code" AS DOUBLE)) FILTER (WHERE isfinite(CAST("violation_code" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM parking_tickets
  UNION ALL SELECT 'parking_tickets' AS table_name, 'street_code1' AS col_name, 10 AS ordinal, 'int' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("street_code1") AS BIGINT) AS null_count, min(CAST("street_code1" AS DOUBLE)) FILTER (WHERE isfinite(CAST("street_code1" AS DOUBLE))) AS num_min, max(CAST("street_code1" AS DOUBLE)) FILTER (WHERE isfinite(CAST("street_code1" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM parking_tickets
  UNION ALL SELECT 'parking_tickets' AS table_name, 'vehicle_expiration_date' AS col_name, 11 AS ordinal, 'int' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("vehicle_expiration_date") AS BIGINT) AS null_count, min(CAST("vehicle_expiration_date" AS DOUBLE)) FILTER (WHERE isfinite(CAST("vehicle_expiration_date" AS DOUBLE))) AS num_min, max(CAST("vehicle_expiration_date" AS DOUBLE)) FILTER (WHERE isfinite(CAST("vehicle_expiration_date" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM parking_tickets
  UNION ALL SELECT 'parking_tickets' AS table_name, 'violation_location' AS col_name, 12 AS ordinal, 'int' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("violation_location") AS BIGINT) AS null_count, min(CAST("violation_location" AS DOUBLE)) FILTER (WHERE isfinite(CAST("violation_location" AS DOUBLE))) AS num_min, max(CAST("violation_location" AS DOUBLE)) FILTER (WHERE isfinite(CAST("violation_location" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM parking_tickets
  UNION ALL SELECT 'parking_tickets' AS table_name, 'violation_precinct' AS col_name, 13 AS ordinal, 'int' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("violation_precinct") AS BIGINT) AS null_count, min(CAST("violation_precinct" AS DOUBLE)) FILTER (WHERE isfinite(CAST("violation_precinct" AS DOUBLE))) AS num_min, max(CAST("violation_precinct" AS DOUBLE)) FILTER (WHERE isfinite(CAST("violation_precinct" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM parking_tickets
  UNION ALL SELECT 'parking_tickets' AS table_name, 'vehicle_year' AS col_name, 19 AS ordinal, 'int' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("vehicle_year") AS BIGINT) AS null_count, min(CAST("vehicle_year" AS DOUBLE)) FILTER (WHERE isfinite(CAST("vehicle_year" AS DOUBLE))) AS num_min, max(CAST("vehicle_year" AS DOUBLE)) FILTER (WHERE isfinite(CAST("vehicle_year" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM parking_tickets
  UNION ALL SELECT 'parking_tickets' AS table_name, 'unregistered_vehicle' AS col_name, 20 AS ordinal, 'boolean' AS data_type, 'boolean' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("unregistered_vehicle") AS BIGINT) AS null_count, min(CAST("unregistered_vehicle" AS DOUBLE)) FILTER (WHERE isfinite(CAST("unregistered_vehicle" AS DOUBLE))) AS num_min, max(CAST("unregistered_vehicle" AS DOUBLE)) FILTER (WHERE isfinite(CAST("unregistered_vehicle" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM parking_tickets
  UNION ALL SELECT 'open_violations' AS table_name, 'summons_number' AS col_name, 1 AS ordinal, 'bigint' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("summons_number") AS BIGINT) AS null_count, min(CAST("summons_number" AS DOUBLE)) FILTER (WHERE isfinite(CAST("summons_number" AS DOUBLE))) AS num_min, max(CAST("summons_number" AS DOUBLE)) FILTER (WHERE isfinite(CAST("summons_number" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM open_violations
  UNION ALL SELECT 'open_violations' AS table_name, 'fine_amount' AS col_name, 8 AS ordinal, 'double' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("fine_amount") AS BIGINT) AS null_count, min(CAST("fine_amount" AS DOUBLE)) FILTER (WHERE isfinite(CAST("fine_amount" AS DOUBLE))) AS num_min, max(CAST("fine_amount" AS DOUBLE)) FILTER (WHERE isfinite(CAST("fine_amount" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM open_violations
  UNION ALL SELECT 'open_violations' AS table_name, 'penalty_amount' AS col_name, 9 AS ordinal, 'double' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("penalty_amount") AS BIGINT) AS null_count, min(CAST("penalty_amount" AS DOUBLE)) FILTER (WHERE isfinite(CAST("penalty_amount" AS DOUBLE))) AS num_min, max(CAST("penalty_amount" AS DOUBLE)) FILTER (WHERE isfinite(CAST("penalty_amount" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM open_violations
  UNION ALL SELECT 'open_violations' AS table_name, 'interest_amount' AS col_name, 10 AS ordinal, 'double' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("interest_amount") AS BIGINT) AS null_count, min(CAST("interest_amount" AS DOUBLE)) FILTER (WHERE isfinite(CAST("interest_amount" AS DOUBLE))) AS num_min, max(CAST("interest_amount" AS DOUBLE)) FILTER (WHERE isfinite(CAST("interest_amount" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM open_violations
  UNION ALL SELECT 'open_violations' AS table_name, 'reduction_amount' AS col_name, 11 AS ordinal, 'double' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("reduction_amount") AS BIGINT) AS null_count, min(CAST("reduction_amount" AS DOUBLE)) FILTER (WHERE isfinite(CAST("reduction_amount" AS DOUBLE))) AS num_min, max(CAST("reduction_amount" AS DOUBLE)) FILTER (WHERE isfinite(CAST("reduction_amount" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM open_violations
  UNION ALL SELECT 'open_violations' AS table_name, 'payment_amount' AS col_name, 12 AS ordinal, 'double' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("payment_amount") AS BIGINT) AS null_count, min(CAST("payment_amount" AS DOUBLE)) FILTER (WHERE isfinite(CAST("payment_amount" AS DOUBLE))) AS num_min, max(CAST("payment_amount" AS DOUBLE)) FILTER (WHERE isfinite(CAST("payment_amount" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM open_violations
  UNION ALL SELECT 'open_violations' AS table_name, 'amount_due' AS col_name, 13 AS ordinal, 'double' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("amount_due") AS BIGINT) AS null_count, min(CAST("amount_due" AS DOUBLE)) FILTER (WHERE isfinite(CAST("amount_due" AS DOUBLE))) AS num_min, max(CAST("amount_due" AS DOUBLE)) FILTER (WHERE isfinite(CAST("amount_due" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM open_violations
  UNION ALL SELECT 'open_violations' AS table_name, 'precinct' AS col_name, 14 AS ordinal, 'int' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("precinct") AS BIGINT) AS null_count, min(CAST("precinct" AS DOUBLE)) FILTER (WHERE isfinite(CAST("precinct" AS DOUBLE))) AS num_min, max(CAST("precinct" AS DOUBLE)) FILTER (WHERE isfinite(CAST("precinct" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM open_violations
  UNION ALL SELECT 'open_violations' AS table_name, 'paid' AS col_name, 19 AS ordinal, 'boolean' AS data_type, 'boolean' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("paid") AS BIGINT) AS null_count, min(CAST("paid" AS DOUBLE)) FILTER (WHERE isfinite(CAST("paid" AS DOUBLE))) AS num_min, max(CAST("paid" AS DOUBLE)) FILTER (WHERE isfinite(CAST("paid" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM open_violations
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
)
SELECT table_name, col_name, num_min, num_max FROM stats WHERE (table_name = 'parking_tickets' AND col_name = 'violation_location') OR (table_name = 'parking_tickets' AND col_name = 'violation_precinct') OR (table_name = 'open_violations' AND col_name = 'reduction_amount') OR (table_name = 'open_violations' AND col_name = 'amount_due') OR (table_name = 'open_violations' AND col_name = 'interest_amount') OR (table_name = 'school_enrollment' AND col_name = 'y2020')
