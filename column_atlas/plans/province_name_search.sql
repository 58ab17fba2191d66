-- City columns whose names hold a word with the first sense of 'province'.
WITH senses AS (
  SELECT DISTINCT lower(token) AS token, sense_id FROM name_lexicon WHERE sense_rank = 1 AND sense_id IS NOT NULL
),
named AS (
  SELECT table_name, column_name AS col_name FROM information_schema.columns
  WHERE table_name IN ('parking_tickets', 'open_violations', 'service_requests', 'restaurant_inspections', 'school_enrollment', 'place_names', 'name_lexicon', 'dataset_catalog')
),
tokens AS (
  SELECT DISTINCT table_name, col_name, unnest(string_split(lower(col_name), '_')) AS token FROM named
),
hits AS (
  SELECT DISTINCT t.table_name, t.col_name FROM tokens t JOIN senses s ON s.token = t.token
  WHERE s.sense_id IN (SELECT sense_id FROM senses WHERE token = 'province')
)
SELECT table_name, col_name, 1.0 AS similarity, CAST(levenshtein('province', col_name) AS INTEGER) AS edit_distance,
       (CASE WHEN NOT regexp_matches('province', '^[A-Za-z]') THEN 'province'
ELSE upper('province'[1]) || rpad(left(replace(substr(regexp_replace(translate(
       upper('province'[1]) || regexp_replace(regexp_replace(upper('province'[2:]), '[HW]', '', 'g'), '[^A-Z]', 'A', 'g'),
       'ABCDEFGHIJKLMNOPQRSTUVWXYZ', '01230120022455012623010202'),
       '(1)+|(2)+|(3)+|(4)+|(5)+|(6)+', '\1\2\3\4\5\6', 'g'), 2), '0', ''), 3), 3, '0') END) = (CASE WHEN NOT regexp_matches(col_name, '^[A-Za-z]') THEN col_name
ELSE upper(col_name[1]) || rpad(left(replace(substr(regexp_replace(translate(
       upper(col_name[1]) || regexp_replace(regexp_replace(upper(col_name[2:]), '[HW]', '', 'g'), '[^A-Z]', 'A', 'g'),
       'ABCDEFGHIJKLMNOPQRSTUVWXYZ', '01230120022455012623010202'),
       '(1)+|(2)+|(3)+|(4)+|(5)+|(6)+', '\1\2\3\4\5\6', 'g'), 2), '0', ''), 3), 3, '0') END) AS same_soundex
FROM hits
