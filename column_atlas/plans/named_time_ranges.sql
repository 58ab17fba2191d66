-- Earliest and latest values of five named time columns.
WITH stats AS (
  SELECT 'parking_tickets' AS table_name, 'issue_date' AS col_name, 5 AS ordinal, 'timestamp_ntz' AS data_type, 'time' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("issue_date") AS BIGINT) AS null_count, CAST(NULL AS DOUBLE) AS num_min, CAST(NULL AS DOUBLE) AS num_max, min(CAST("issue_date" AS TIMESTAMP)) AS time_min, max(CAST("issue_date" AS TIMESTAMP)) AS time_max FROM parking_tickets
  UNION ALL SELECT 'service_requests' AS table_name, 'created_date' AS col_name, 2 AS ordinal, 'timestamp' AS data_type, 'time' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("created_date") AS BIGINT) AS null_count, CAST(NULL AS DOUBLE) AS num_min, CAST(NULL AS DOUBLE) AS num_max, min(timezone('UTC', "created_date")) AS time_min, max(timezone('UTC', "created_date")) AS time_max FROM service_requests
  UNION ALL SELECT 'service_requests' AS table_name, 'closed_date' AS col_name, 3 AS ordinal, 'timestamp' AS data_type, 'time' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("closed_date") AS BIGINT) AS null_count, CAST(NULL AS DOUBLE) AS num_min, CAST(NULL AS DOUBLE) AS num_max, min(timezone('UTC', "closed_date")) AS time_min, max(timezone('UTC', "closed_date")) AS time_max FROM service_requests
  UNION ALL SELECT 'restaurant_inspections' AS table_name, 'inspection_date' AS col_name, 9 AS ordinal, 'date' AS data_type, 'time' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("inspection_date") AS BIGINT) AS null_count, CAST(NULL AS DOUBLE) AS num_min, CAST(NULL AS DOUBLE) AS num_max, min(CAST("inspection_date" AS TIMESTAMP)) AS time_min, max(CAST("inspection_date" AS TIMESTAMP)) AS time_max FROM restaurant_inspections
  UNION ALL SELECT 'restaurant_inspections' AS table_name, 'record_date' AS col_name, 16 AS ordinal, 'timestamp_ntz' AS data_type, 'time' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("record_date") AS BIGINT) AS null_count, CAST(NULL AS DOUBLE) AS num_min, CAST(NULL AS DOUBLE) AS num_max, min(CAST("record_date" AS TIMESTAMP)) AS time_min, max(CAST("record_date" AS TIMESTAMP)) AS time_max FROM restaurant_inspections
)
SELECT table_name, col_name, time_min, time_max FROM stats WHERE (table_name = 'parking_tickets' AND col_name = 'issue_date') OR (table_name = 'service_requests' AND col_name = 'created_date') OR (table_name = 'service_requests' AND col_name = 'closed_date') OR (table_name = 'restaurant_inspections' AND col_name = 'inspection_date') OR (table_name = 'restaurant_inspections' AND col_name = 'record_date')
