-- Open-violation and ticket column names scoring above one half in path similarity:
-- a path of one edge already scores one half, so these are the names sharing a first sense,
-- each at similarity 1.0 over zero edges.
WITH senses AS (
  SELECT DISTINCT lower(token) AS token, sense_id FROM name_lexicon WHERE sense_rank = 1 AND sense_id IS NOT NULL
),
named AS (
  SELECT table_name, column_name AS col_name FROM information_schema.columns
  WHERE table_name IN ('open_violations', 'parking_tickets')
),
tokens AS (
  SELECT DISTINCT table_name, col_name, unnest(string_split(lower(col_name), '_')) AS token FROM named
),
sensed AS (SELECT t.table_name, t.col_name, s.sense_id FROM tokens t JOIN senses s ON s.token = t.token WHERE t.token <> ''),
pairs AS (
  SELECT DISTINCT l.col_name AS left_col, r.col_name AS right_col
  FROM sensed l JOIN sensed r ON l.sense_id = r.sense_id
  WHERE l.table_name = 'open_violations' AND r.table_name = 'parking_tickets'
)
SELECT left_col, right_col, 1.0 AS similarity, 0 AS path_edges, CAST(levenshtein(left_col, right_col) AS INTEGER) AS edit_distance,
       (CASE WHEN NOT regexp_matches(left_col, '^[A-Za-z]') THEN left_col
ELSE upper(left_col[1]) || rpad(left(replace(substr(regexp_replace(translate(
       upper(left_col[1]) || regexp_replace(regexp_replace(upper(left_col[2:]), '[HW]', '', 'g'), '[^A-Z]', 'A', 'g'),
       'ABCDEFGHIJKLMNOPQRSTUVWXYZ', '01230120022455012623010202'),
       '(1)+|(2)+|(3)+|(4)+|(5)+|(6)+', '\1\2\3\4\5\6', 'g'), 2), '0', ''), 3), 3, '0') END) = (CASE WHEN NOT regexp_matches(right_col, '^[A-Za-z]') THEN right_col
ELSE upper(right_col[1]) || rpad(left(replace(substr(regexp_replace(translate(
       upper(right_col[1]) || regexp_replace(regexp_replace(upper(right_col[2:]), '[HW]', '', 'g'), '[^A-Z]', 'A', 'g'),
       'ABCDEFGHIJKLMNOPQRSTUVWXYZ', '01230120022455012623010202'),
       '(1)+|(2)+|(3)+|(4)+|(5)+|(6)+', '\1\2\3\4\5\6', 'g'), 2), '0', ''), 3), 3, '0') END) AS same_soundex
FROM pairs
