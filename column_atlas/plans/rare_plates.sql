-- Rarest plates of each violation table within 2% of its rows.
WITH vc AS (
  SELECT 'parking_tickets' AS table_name, 'plate_id' AS col_name, CAST("plate_id" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM parking_tickets GROUP BY 3
  UNION ALL SELECT 'open_violations' AS table_name, 'plate' AS col_name, CAST("plate" AS VARCHAR) AS col_value, CAST(count(*) AS BIGINT) AS cnt FROM open_violations GROUP BY 3
),
rows_ AS (
  SELECT 'open_violations' AS table_name, count(*) AS n FROM open_violations
  UNION ALL SELECT 'parking_tickets' AS table_name, count(*) AS n FROM parking_tickets
),
ordered AS (
  SELECT v.table_name, v.col_name, v.col_value, v.cnt,
         sum(v.cnt) OVER (PARTITION BY v.table_name, v.col_name ORDER BY v.cnt, v.col_value NULLS FIRST
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
         CAST(round_even(r.n * 0.02, 0) AS BIGINT) AS budget
  FROM vc v JOIN rows_ r ON r.table_name = v.table_name
)
SELECT table_name, col_name, col_value, cnt FROM ordered WHERE running < budget
