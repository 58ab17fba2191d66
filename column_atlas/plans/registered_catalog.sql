-- Catalog datasets whose table holds rows, with their registered names and sizes.
WITH cat AS (SELECT DISTINCT dataset_id, table_name FROM dataset_catalog WHERE dataset_id IS NOT NULL AND table_name IS NOT NULL),
sizes AS (
  SELECT 'parking_tickets' AS table_name, CAST(21 AS INTEGER) AS n_columns, CAST(count(*) AS BIGINT) AS row_count FROM parking_tickets
  UNION ALL SELECT 'open_violations' AS table_name, CAST(19 AS INTEGER) AS n_columns, CAST(count(*) AS BIGINT) AS row_count FROM open_violations
  UNION ALL SELECT 'service_requests' AS table_name, CAST(15 AS INTEGER) AS n_columns, CAST(count(*) AS BIGINT) AS row_count FROM service_requests
  UNION ALL SELECT 'restaurant_inspections' AS table_name, CAST(19 AS INTEGER) AS n_columns, CAST(count(*) AS BIGINT) AS row_count FROM restaurant_inspections
  UNION ALL SELECT 'school_enrollment' AS table_name, CAST(18 AS INTEGER) AS n_columns, CAST(count(*) AS BIGINT) AS row_count FROM school_enrollment
  UNION ALL SELECT 'place_names' AS table_name, CAST(4 AS INTEGER) AS n_columns, CAST(count(*) AS BIGINT) AS row_count FROM place_names
  UNION ALL SELECT 'name_lexicon' AS table_name, CAST(3 AS INTEGER) AS n_columns, CAST(count(*) AS BIGINT) AS row_count FROM name_lexicon
)
SELECT c.dataset_id, 'nyc_' || replace(c.dataset_id, '-', '_') AS registered_name, c.table_name AS source_table, s.n_columns, s.row_count
FROM cat c JOIN sizes s ON s.table_name = c.table_name WHERE s.row_count > 0
