-- The five most frequent premise-type pairs of complaints and inspections.
WITH vc AS (
  SELECT 'service_requests' AS table_name, 'location_type' AS col_name, CAST("location_type" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM service_requests GROUP BY 3
  UNION ALL SELECT 'restaurant_inspections' AS table_name, 'cuisine_description' AS col_name, CAST("cuisine_description" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM restaurant_inspections GROUP BY 3
)
SELECT table_name, col_name, col_value, cnt FROM vc
ORDER BY cnt DESC, table_name, col_name, col_value NULLS FIRST LIMIT 5
