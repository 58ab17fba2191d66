-- Per city table: row count and number of columns of each kind.
WITH cols AS (
  SELECT table_name, column_name AS col_name, CAST(ordinal_position AS INTEGER) AS ordinal,
         CASE data_type
    WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'INTEGER' THEN 'int'
    WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double' WHEN 'FLOAT' THEN 'float'
    WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'DATE' THEN 'date'
    WHEN 'STRUCT(latitude DOUBLE, longitude DOUBLE, human_address VARCHAR)' THEN 'struct<latitude:double,longitude:double,human_address:string>'
    ELSE lower(replace(data_type, ' ', '')) END AS data_type,
         CASE
    WHEN data_type = 'VARCHAR' THEN 'string'
    WHEN data_type = 'BOOLEAN' THEN 'boolean'
    WHEN data_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'FLOAT', 'DOUBLE') OR data_type LIKE 'DECIMAL%' THEN 'numeric'
    WHEN data_type IN ('TIMESTAMP', 'TIMESTAMP WITH TIME ZONE', 'DATE') THEN 'time'
    ELSE 'other' END AS kind
  FROM information_schema.columns
  WHERE table_name IN ('parking_tickets', 'open_violations', 'service_requests', 'restaurant_inspections', 'school_enrollment', 'place_names', 'name_lexicon', 'dataset_catalog')
),
rowcounts AS (
  SELECT 'parking_tickets' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM parking_tickets
  UNION ALL SELECT 'open_violations' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM open_violations
  UNION ALL SELECT 'service_requests' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM service_requests
  UNION ALL SELECT 'restaurant_inspections' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM restaurant_inspections
  UNION ALL SELECT 'school_enrollment' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM school_enrollment
  UNION ALL SELECT 'place_names' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM place_names
  UNION ALL SELECT 'name_lexicon' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM name_lexicon
  UNION ALL SELECT 'dataset_catalog' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM dataset_catalog
)
SELECT r.table_name, r.row_count, CAST(count(*) AS INTEGER) AS n_columns,
       CAST(count(*) FILTER (WHERE kind = 'string') AS INTEGER) AS n_string,
       CAST(count(*) FILTER (WHERE kind = 'boolean') AS INTEGER) AS n_boolean,
       CAST(count(*) FILTER (WHERE kind = 'numeric') AS INTEGER) AS n_numeric,
       CAST(count(*) FILTER (WHERE kind = 'time') AS INTEGER) AS n_time,
       CAST(count(*) FILTER (WHERE kind = 'other') AS INTEGER) AS n_other
FROM rowcounts r JOIN cols c ON c.table_name = r.table_name
GROUP BY r.table_name, r.row_count
