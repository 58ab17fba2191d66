-- Which of four requested names have a saved profile, with their column counts.
WITH req AS (SELECT * FROM (VALUES ('open_violations'), ('place_names'), ('no_such_table')) v(table_name)),
saved AS (
  SELECT table_name, CAST(count(*) AS INTEGER) AS n FROM information_schema.columns
  WHERE table_name IN ('open_violations', 'place_names') GROUP BY 1
)
SELECT r.table_name, s.n IS NOT NULL AS attached, s.n AS n_columns FROM req r LEFT JOIN saved s ON s.table_name = r.table_name
