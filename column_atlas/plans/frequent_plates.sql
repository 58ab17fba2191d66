-- The ten most frequent (plate column, plate) pairs.
WITH vc AS (
  SELECT 'parking_tickets' AS table_name, 'plate_id' AS col_name, CAST("plate_id" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM parking_tickets GROUP BY 3
  UNION ALL SELECT 'open_violations' AS table_name, 'plate' AS col_name, CAST("plate" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM open_violations GROUP BY 3
)
SELECT table_name, col_name, col_value, cnt FROM vc
ORDER BY cnt DESC, table_name, col_name, col_value NULLS FIRST LIMIT 10
