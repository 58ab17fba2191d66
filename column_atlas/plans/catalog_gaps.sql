-- Catalog datasets without data among the city tables, and city tables the catalog does not list.
WITH cat AS (SELECT DISTINCT dataset_id, table_name FROM dataset_catalog WHERE dataset_id IS NOT NULL),
tabs AS (SELECT * FROM (VALUES ('parking_tickets'), ('open_violations'), ('service_requests'), ('restaurant_inspections'), ('school_enrollment'), ('place_names'), ('name_lexicon'), ('dataset_catalog')) v(table_name))
SELECT dataset_id, table_name, 'missing_data' AS gap FROM cat
WHERE table_name IS NULL OR table_name NOT IN (SELECT table_name FROM tabs)
UNION ALL
SELECT CAST(NULL AS VARCHAR) AS dataset_id, table_name, 'not_listed' AS gap FROM tabs
WHERE table_name <> 'dataset_catalog' AND table_name NOT IN (SELECT table_name FROM cat WHERE table_name IS NOT NULL)
