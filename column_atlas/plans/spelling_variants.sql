-- Spellings that differ from a commoner one of their column by case or white space only; vc holds the value counts.
, forms AS (
  SELECT *, lower(regexp_replace(trim(col_value, E' \t\r\n'), E'[ \t\r\n]+', ' ', 'g')) AS form
  FROM vc WHERE col_value IS NOT NULL
), ranked AS (
  SELECT *, first_value(col_value) OVER (PARTITION BY table_name, col_name, form ORDER BY cnt DESC, encode(col_value)) AS preferred
  FROM forms
)
SELECT table_name, col_name, col_value, preferred, cnt FROM ranked WHERE col_value <> preferred
