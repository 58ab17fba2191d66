-- Raw and cleaned column names of two tables (all are already clean).
SELECT table_name, CAST(ordinal_position AS INTEGER) AS ordinal, column_name AS raw_name,
       replace(replace(trim(column_name), '.', ''), '`', '') AS clean_name
FROM information_schema.columns
WHERE table_name IN ('restaurant_inspections', 'school_enrollment')
