-- Column names of different city tables that sound alike or are at most two edits apart.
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
pairs AS (
  SELECT l.table_name AS left_table, l.col_name AS left_col, r.table_name AS right_table, r.col_name AS right_col,
         CAST(levenshtein(l.col_name, r.col_name) AS INTEGER) AS edit_distance,
         (CASE WHEN NOT regexp_matches(l.col_name, '^[A-Za-z]') THEN l.col_name
ELSE upper(l.col_name[1]) || rpad(left(replace(substr(regexp_replace(translate(
       upper(l.col_name[1]) || regexp_replace(regexp_replace(upper(l.col_name[2:]), '[HW]', '', 'g'), '[^A-Z]', 'A', 'g'),
       'ABCDEFGHIJKLMNOPQRSTUVWXYZ', '01230120022455012623010202'),
       '(1)+|(2)+|(3)+|(4)+|(5)+|(6)+', '\1\2\3\4\5\6', 'g'), 2), '0', ''), 3), 3, '0') END) = (CASE WHEN NOT regexp_matches(r.col_name, '^[A-Za-z]') THEN r.col_name
ELSE upper(r.col_name[1]) || rpad(left(replace(substr(regexp_replace(translate(
       upper(r.col_name[1]) || regexp_replace(regexp_replace(upper(r.col_name[2:]), '[HW]', '', 'g'), '[^A-Z]', 'A', 'g'),
       'ABCDEFGHIJKLMNOPQRSTUVWXYZ', '01230120022455012623010202'),
       '(1)+|(2)+|(3)+|(4)+|(5)+|(6)+', '\1\2\3\4\5\6', 'g'), 2), '0', ''), 3), 3, '0') END) AS same_soundex
  FROM cols l JOIN cols r ON l.table_name < r.table_name
)
SELECT * FROM pairs WHERE same_soundex OR edit_distance <= 2
