-- Every column of the eight city tables with its ordinal, Spark type and kind.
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
)
SELECT table_name, col_name, ordinal, data_type, kind FROM cols
