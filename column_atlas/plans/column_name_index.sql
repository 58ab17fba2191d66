-- Tokens of every city column name with their first word sense.
WITH senses AS (
  SELECT DISTINCT lower(token) AS token, sense_id FROM name_lexicon WHERE sense_rank = 1 AND sense_id IS NOT NULL
),
named AS (
  SELECT table_name, column_name AS col_name FROM information_schema.columns
  WHERE table_name IN ('parking_tickets', 'open_violations', 'service_requests', 'restaurant_inspections', 'school_enrollment', 'place_names', 'name_lexicon', 'dataset_catalog')
),
tokens AS (
  SELECT DISTINCT table_name, col_name, unnest(string_split(lower(col_name), '_')) AS token FROM named
)
SELECT t.table_name, t.col_name, t.token, s.sense_id FROM tokens t LEFT JOIN senses s ON s.token = t.token WHERE t.token <> ''
