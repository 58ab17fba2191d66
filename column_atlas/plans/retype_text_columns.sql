-- Text columns at least 95 % of whose values are dates or numbers, with their bounds; vc holds the value counts.
, v AS (
  SELECT table_name, col_name, cnt, trim(col_value, E' \t\r\n') AS t FROM vc WHERE trim(col_value, E' \t\r\n') <> ''
), typed AS (
  SELECT *,
         CASE WHEN regexp_full_match(t, '[+-]?(0|[1-9][0-9]*)(\.[0-9]+)?') THEN CAST(t AS DOUBLE) END AS number,
         CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND t >= '0001' THEN TRY_CAST(t AS DATE)
              WHEN regexp_full_match(t, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND t[7:] >= '0001'
              THEN TRY_CAST(t[7:] || '-' || t[1:2] || '-' || t[4:5] AS DATE) END AS day
  FROM v
), sums AS (
  SELECT table_name, col_name, sum(cnt) AS n, coalesce(sum(cnt) FILTER (number IS NOT NULL), 0) AS numbers,
         coalesce(sum(cnt) FILTER (day IS NOT NULL), 0) AS days,
         min(number) AS num_min, max(number) AS num_max, min(day) AS day_min, max(day) AS day_max
  FROM typed GROUP BY ALL
)
SELECT table_name, col_name, 'number', CAST(n AS BIGINT), CAST(numbers AS BIGINT), num_min, num_max, NULL::TIMESTAMP, NULL::TIMESTAMP
FROM sums WHERE numbers >= 0.95 * n
UNION ALL
SELECT table_name, col_name, 'date', CAST(n AS BIGINT), CAST(days AS BIGINT), NULL, NULL, CAST(day_min AS TIMESTAMP), CAST(day_max AS TIMESTAMP)
FROM sums WHERE days >= 0.95 * n
