-- Statistics of every column of the enrolment table.
WITH stats AS (
  SELECT 'school_enrollment' AS table_name, 'dbn' AS col_name, 1 AS ordinal, 'string' AS data_type, 'string' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("dbn") AS BIGINT) AS null_count, CAST(NULL AS DOUBLE) AS num_min, CAST(NULL AS DOUBLE) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM school_enrollment
  UNION ALL SELECT 'school_enrollment' AS table_name, 'school_name' AS col_name, 2 AS ordinal, 'string' AS data_type, 'string' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("school_name") AS BIGINT) AS null_count, CAST(NULL AS DOUBLE) AS num_min, CAST(NULL AS DOUBLE) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM school_enrollment
  UNION ALL SELECT 'school_enrollment' AS table_name, 'grade' AS col_name, 3 AS ordinal, 'string' AS data_type, 'string' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("grade") AS BIGINT) AS null_count, CAST(NULL AS DOUBLE) AS num_min, CAST(NULL AS DOUBLE) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM school_enrollment
  UNION ALL SELECT 'school_enrollment' AS table_name, 'y2008' AS col_name, 4 AS ordinal, 'int' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("y2008") AS BIGINT) AS null_count, min(CAST("y2008" AS DOUBLE)) FILTER (WHERE isfinite(CAST("y2008" AS DOUBLE))) AS num_min, max(CAST("y2008" AS DOUBLE)) FILTER (WHERE isfinite(CAST("y2008" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM school_enrollment
  UNION ALL SELECT 'school_enrollment' AS table_name, 'y2009' AS col_name, 5 AS ordinal, 'int' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("y2009") AS BIGINT) AS null_count, min(CAST("y2009" AS DOUBLE)) FILTER (WHERE isfinite(CAST("y2009" AS DOUBLE))) AS num_min, max(CAST("y2009" AS DOUBLE)) FILTER (WHERE isfinite(CAST("y2009" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM school_enrollment
  UNION ALL SELECT 'school_enrollment' AS table_name, 'y2010' AS col_name, 6 AS ordinal, 'int' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("y2010") AS BIGINT) AS null_count, min(CAST("y2010" AS DOUBLE)) FILTER (WHERE isfinite(CAST("y2010" AS DOUBLE))) AS num_min, max(CAST("y2010" AS DOUBLE)) FILTER (WHERE isfinite(CAST("y2010" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM school_enrollment
  UNION ALL SELECT 'school_enrollment' AS table_name, 'y2011' AS col_name, 7 AS ordinal, 'int' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("y2011") AS BIGINT) AS null_count, min(CAST("y2011" AS DOUBLE)) FILTER (WHERE isfinite(CAST("y2011" AS DOUBLE))) AS num_min, max(CAST("y2011" AS DOUBLE)) FILTER (WHERE isfinite(CAST("y2011" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM school_enrollment
  UNION ALL SELECT 'school_enrollment' AS table_name, 'y2012' AS col_name, 8 AS ordinal, 'int' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("y2012") AS BIGINT) AS null_count, min(CAST("y2012" AS DOUBLE)) FILTER (WHERE isfinite(CAST("y2012" AS DOUBLE))) AS num_min, max(CAST("y2012" AS DOUBLE)) FILTER (WHERE isfinite(CAST("y2012" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM school_enrollment
  UNION ALL SELECT 'school_enrollment' AS table_name, 'y2013' AS col_name, 9 AS ordinal, 'int' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("y2013") AS BIGINT) AS null_count, min(CAST("y2013" AS DOUBLE)) FILTER (WHERE isfinite(CAST("y2013" AS DOUBLE))) AS num_min, max(CAST("y2013" AS DOUBLE)) FILTER (WHERE isfinite(CAST("y2013" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM school_enrollment
  UNION ALL SELECT 'school_enrollment' AS table_name, 'y2014' AS col_name, 10 AS ordinal, 'int' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("y2014") AS BIGINT) AS null_count, min(CAST("y2014" AS DOUBLE)) FILTER (WHERE isfinite(CAST("y2014" AS DOUBLE))) AS num_min, max(CAST("y2014" AS DOUBLE)) FILTER (WHERE isfinite(CAST("y2014" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM school_enrollment
  UNION ALL SELECT 'school_enrollment' AS table_name, 'y2015' AS col_name, 11 AS ordinal, 'int' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("y2015") AS BIGINT) AS null_count, min(CAST("y2015" AS DOUBLE)) FILTER (WHERE isfinite(CAST("y2015" AS DOUBLE))) AS num_min, max(CAST("y2015" AS DOUBLE)) FILTER (WHERE isfinite(CAST("y2015" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM school_enrollment
  UNION ALL SELECT 'school_enrollment' AS table_name, 'y2016' AS col_name, 12 AS ordinal, 'int' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("y2016") AS BIGINT) AS null_count, min(CAST("y2016" AS DOUBLE)) FILTER (WHERE isfinite(CAST("y2016" AS DOUBLE))) AS num_min, max(CAST("y2016" AS DOUBLE)) FILTER (WHERE isfinite(CAST("y2016" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM school_enrollment
  UNION ALL SELECT 'school_enrollment' AS table_name, 'y2017' AS col_name, 13 AS ordinal, 'int' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("y2017") AS BIGINT) AS null_count, min(CAST("y2017" AS DOUBLE)) FILTER (WHERE isfinite(CAST("y2017" AS DOUBLE))) AS num_min, max(CAST("y2017" AS DOUBLE)) FILTER (WHERE isfinite(CAST("y2017" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM school_enrollment
  UNION ALL SELECT 'school_enrollment' AS table_name, 'y2018' AS col_name, 14 AS ordinal, 'int' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("y2018") AS BIGINT) AS null_count, min(CAST("y2018" AS DOUBLE)) FILTER (WHERE isfinite(CAST("y2018" AS DOUBLE))) AS num_min, max(CAST("y2018" AS DOUBLE)) FILTER (WHERE isfinite(CAST("y2018" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM school_enrollment
  UNION ALL SELECT 'school_enrollment' AS table_name, 'y2019' AS col_name, 15 AS ordinal, 'int' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("y2019") AS BIGINT) AS null_count, min(CAST("y2019" AS DOUBLE)) FILTER (WHERE isfinite(CAST("y2019" AS DOUBLE))) AS num_min, max(CAST("y2019" AS DOUBLE)) FILTER (WHERE isfinite(CAST("y2019" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM school_enrollment
  UNION ALL SELECT 'school_enrollment' AS table_name, 'y2020' AS col_name, 16 AS ordinal, 'int' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("y2020") AS BIGINT) AS null_count, min(CAST("y2020" AS DOUBLE)) FILTER (WHERE isfinite(CAST("y2020" AS DOUBLE))) AS num_min, max(CAST("y2020" AS DOUBLE)) FILTER (WHERE isfinite(CAST("y2020" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM school_enrollment
  UNION ALL SELECT 'school_enrollment' AS table_name, 'pct_female' AS col_name, 17 AS ordinal, 'double' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("pct_female") AS BIGINT) AS null_count, min(CAST("pct_female" AS DOUBLE)) FILTER (WHERE isfinite(CAST("pct_female" AS DOUBLE))) AS num_min, max(CAST("pct_female" AS DOUBLE)) FILTER (WHERE isfinite(CAST("pct_female" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM school_enrollment
  UNION ALL SELECT 'school_enrollment' AS table_name, 'is_charter' AS col_name, 18 AS ordinal, 'boolean' AS data_type, 'boolean' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("is_charter") AS BIGINT) AS null_count, min(CAST("is_charter" AS DOUBLE)) FILTER (WHERE isfinite(CAST("is_charter" AS DOUBLE))) AS num_min, max(CAST("is_charter" AS DOUBLE)) FILTER (WHERE isfinite(CAST("is_charter" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM school_enrollment
)
SELECT table_name, col_name, ordinal, data_type, kind, row_count, null_count, num_min, num_max, time_min, time_max FROM stats
