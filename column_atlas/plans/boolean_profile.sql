-- Row count, NULL count and 0/1 bounds of the boolean columns of three tables.
WITH stats AS (
  SELECT 'parking_tickets' AS table_name, 'unregistered_vehicle' AS col_name, 20 AS ordinal, 'boolean' AS data_type, 'boolean' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("unregistered_vehicle") AS BIGINT) AS null_count, min(CAST("unregistered_vehicle" AS DOUBLE)) FILTER (WHERE isfinite(CAST("unregistered_vehicle" AS DOUBLE))) AS num_min, max(CAST("unregistered_vehicle" AS DOUBLE)) FILTER (WHERE isfinite(CAST("unregistered_vehicle" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM parking_tickets
  UNION ALL SELECT 'open_violations' AS table_name, 'paid' AS col_name, 19 AS ordinal, 'boolean' AS data_type, 'boolean' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("paid") AS BIGINT) AS null_count, min(CAST("paid" AS DOUBLE)) FILTER (WHERE isfinite(CAST("paid" AS DOUBLE))) AS num_min, max(CAST("paid" AS DOUBLE)) FILTER (WHERE isfinite(CAST("paid" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM open_violations
  UNION ALL SELECT 'school_enrollment' AS table_name, 'is_charter' AS col_name, 18 AS ordinal, 'boolean' AS data_type, 'boolean' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("is_charter") AS BIGINT) AS null_count, min(CAST("is_charter" AS DOUBLE)) FILTER (WHERE isfinite(CAST("is_charter" AS DOUBLE))) AS num_min, max(CAST("is_charter" AS DOUBLE)) FILTER (WHERE isfinite(CAST("is_charter" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM school_enrollment
)
SELECT table_name, col_name, row_count, null_count, num_min, num_max FROM stats
