-- Order-table columns whose range scores IoU above 0.1 against customer account balances.
WITH stats AS (
  SELECT 'customer' AS table_name, 'c_custkey' AS col_name, 1 AS ordinal, 'bigint' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("c_custkey") AS BIGINT) AS null_count, min(CAST("c_custkey" AS DOUBLE)) FILTER (WHERE isfinite(CAST("c_custkey" AS DOUBLE))) AS num_min, max(CAST("c_custkey" AS DOUBLE)) FILTER (WHERE isfinite(CAST("c_custkey" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM customer
  UNION ALL SELECT 'customer' AS table_name, 'c_nationkey' AS col_name, 3 AS ordinal, 'int' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("c_nationkey") AS BIGINT) AS null_count, min(CAST("c_nationkey" AS DOUBLE)) FILTER (WHERE isfinite(CAST("c_nationkey" AS DOUBLE))) AS num_min, max(CAST("c_nationkey" AS DOUBLE)) FILTER (WHERE isfinite(CAST("c_nationkey" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM customer
  UNION ALL SELECT 'customer' AS table_name, 'c_acctbal' AS col_name, 4 AS ordinal, 'double' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("c_acctbal") AS BIGINT) AS null_count, min(CAST("c_acctbal" AS DOUBLE)) FILTER (WHERE isfinite(CAST("c_acctbal" AS DOUBLE))) AS num_min, max(CAST("c_acctbal" AS DOUBLE)) FILTER (WHERE isfinite(CAST("c_acctbal" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM customer
  UNION ALL SELECT 'supplier' AS table_name, 's_suppkey' AS col_name, 1 AS ordinal, 'bigint' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("s_suppkey") AS BIGINT) AS null_count, min(CAST("s_suppkey" AS DOUBLE)) FILTER (WHERE isfinite(CAST("s_suppkey" AS DOUBLE))) AS num_min, max(CAST("s_suppkey" AS DOUBLE)) FILTER (WHERE isfinite(CAST("s_suppkey" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM supplier
  UNION ALL SELECT 'supplier' AS table_name, 's_nationkey' AS col_name, 3 AS ordinal, 'int' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("s_nationkey") AS BIGINT) AS null_count, min(CAST("s_nationkey" AS DOUBLE)) FILTER (WHERE isfinite(CAST("s_nationkey" AS DOUBLE))) AS num_min, max(CAST("s_nationkey" AS DOUBLE)) FILTER (WHERE isfinite(CAST("s_nationkey" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM supplier
  UNION ALL SELECT 'supplier' AS table_name, 's_acctbal' AS col_name, 4 AS ordinal, 'double' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("s_acctbal") AS BIGINT) AS null_count, min(CAST("s_acctbal" AS DOUBLE)) FILTER (WHERE isfinite(CAST("s_acctbal" AS DOUBLE))) AS num_min, max(CAST("s_acctbal" AS DOUBLE)) FILTER (WHERE isfinite(CAST("s_acctbal" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM supplier
  UNION ALL SELECT 'part' AS table_name, 'p_partkey' AS col_name, 1 AS ordinal, 'bigint' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("p_partkey") AS BIGINT) AS null_count, min(CAST("p_partkey" AS DOUBLE)) FILTER (WHERE isfinite(CAST("p_partkey" AS DOUBLE))) AS num_min, max(CAST("p_partkey" AS DOUBLE)) FILTER (WHERE isfinite(CAST("p_partkey" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM part
  UNION ALL SELECT 'part' AS table_name, 'p_size' AS col_name, 5 AS ordinal, 'int' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("p_size") AS BIGINT) AS null_count, min(CAST("p_size" AS DOUBLE)) FILTER (WHERE isfinite(CAST("p_size" AS DOUBLE))) AS num_min, max(CAST("p_size" AS DOUBLE)) FILTER (WHERE isfinite(CAST("p_size" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM part
  UNION ALL SELECT 'part' AS table_name, 'p_retailprice' AS col_name, 6 AS ordinal, 'double' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("p_retailprice") AS BIGINT) AS null_count, min(CAST("p_retailprice" AS DOUBLE)) FILTER (WHERE isfinite(CAST("p_retailprice" AS DOUBLE))) AS num_min, max(CAST("p_retailprice" AS DOUBLE)) FILTER (WHERE isfinite(CAST("p_retailprice" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM part
  UNION ALL SELECT 'orders' AS table_name, 'o_orderkey' AS col_name, 1 AS ordinal, 'bigint' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("o_orderkey") AS BIGINT) AS null_count, min(CAST("o_orderkey" AS DOUBLE)) FILTER (WHERE isfinite(CAST("o_orderkey" AS DOUBLE))) AS num_min, max(CAST("o_orderkey" AS DOUBLE)) FILTER (WHERE isfinite(CAST("o_orderkey" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM orders
  UNION ALL SELECT 'orders' AS table_name, 'o_custkey' AS col_name, 2 AS ordinal, 'bigint' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("o_custkey") AS BIGINT) AS null_count, min(CAST("o_custkey" AS DOUBLE)) FILTER (WHERE isfinite(CAST("o_custkey" AS DOUBLE))) AS num_min, max(CAST("o_custkey" AS DOUBLE)) FILTER (WHERE isfinite(CAST("o_custkey" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM orders
  UNION ALL SELECT 'orders' AS table_name, 'o_totalprice' AS col_name, 4 AS ordinal, 'double' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("o_totalprice") AS BIGINT) AS null_count, min(CAST("o_totalprice" AS DOUBLE)) FILTER (WHERE isfinite(CAST("o_totalprice" AS DOUBLE))) AS num_min, max(CAST("o_totalprice" AS DOUBLE)) FILTER (WHERE isfinite(CAST("o_totalprice" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM orders
  UNION ALL SELECT 'lineitem' AS table_name, 'l_orderkey' AS col_name, 1 AS ordinal, 'bigint' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("l_orderkey") AS BIGINT) AS null_count, min(CAST("l_orderkey" AS DOUBLE)) FILTER (WHERE isfinite(CAST("l_orderkey" AS DOUBLE))) AS num_min, max(CAST("l_orderkey" AS DOUBLE)) FILTER (WHERE isfinite(CAST("l_orderkey" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM lineitem
  UNION ALL SELECT 'lineitem' AS table_name, 'l_partkey' AS col_name, 2 AS ordinal, 'bigint' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("l_partkey") AS BIGINT) AS null_count, min(CAST("l_partkey" AS DOUBLE)) FILTER (WHERE isfinite(CAST("l_partkey" AS DOUBLE))) AS num_min, max(CAST("l_partkey" AS DOUBLE)) FILTER (WHERE isfinite(CAST("l_partkey" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM lineitem
  UNION ALL SELECT 'lineitem' AS table_name, 'l_suppkey' AS col_name, 3 AS ordinal, 'bigint' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("l_suppkey") AS BIGINT) AS null_count, min(CAST("l_suppkey" AS DOUBLE)) FILTER (WHERE isfinite(CAST("l_suppkey" AS DOUBLE))) AS num_min, max(CAST("l_suppkey" AS DOUBLE)) FILTER (WHERE isfinite(CAST("l_suppkey" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM lineitem
  UNION ALL SELECT 'lineitem' AS table_name, 'l_linenumber' AS col_name, 4 AS ordinal, 'int' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("l_linenumber") AS BIGINT) AS null_count, min(CAST("l_linenumber" AS DOUBLE)) FILTER (WHERE isfinite(CAST("l_linenumber" AS DOUBLE))) AS num_min, max(CAST("l_linenumber" AS DOUBLE)) FILTER (WHERE isfinite(CAST("l_linenumber" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM lineitem
  UNION ALL SELECT 'lineitem' AS table_name, 'l_quantity' AS col_name, 5 AS ordinal, 'double' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("l_quantity") AS BIGINT) AS null_count, min(CAST("l_quantity" AS DOUBLE)) FILTER (WHERE isfinite(CAST("l_quantity" AS DOUBLE))) AS num_min, max(CAST("l_quantity" AS DOUBLE)) FILTER (WHERE isfinite(CAST("l_quantity" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM lineitem
  UNION ALL SELECT 'lineitem' AS table_name, 'l_extendedprice' AS col_name, 6 AS ordinal, 'double' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("l_extendedprice") AS BIGINT) AS null_count, min(CAST("l_extendedprice" AS DOUBLE)) FILTER (WHERE isfinite(CAST("l_extendedprice" AS DOUBLE))) AS num_min, max(CAST("l_extendedprice" AS DOUBLE)) FILTER (WHERE isfinite(CAST("l_extendedprice" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM lineitem
  UNION ALL SELECT 'lineitem' AS table_name, 'l_discount' AS col_name, 7 AS ordinal, 'double' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("l_discount") AS BIGINT) AS null_count, min(CAST("l_discount" AS DOUBLE)) FILTER (WHERE isfinite(CAST("l_discount" AS DOUBLE))) AS num_min, max(CAST("l_discount" AS DOUBLE)) FILTER (WHERE isfinite(CAST("l_discount" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM lineitem
  UNION ALL SELECT 'lineitem' AS table_name, 'l_tax' AS col_name, 8 AS ordinal, 'double' AS data_type, 'numeric' AS kind, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("l_tax") AS BIGINT) AS null_count, min(CAST("l_tax" AS DOUBLE)) FILTER (WHERE isfinite(CAST("l_tax" AS DOUBLE))) AS num_min, max(CAST("l_tax" AS DOUBLE)) FILTER (WHERE isfinite(CAST("l_tax" AS DOUBLE))) AS num_max, CAST(NULL AS TIMESTAMP) AS time_min, CAST(NULL AS TIMESTAMP) AS time_max FROM lineitem
),
bounded AS (
  SELECT * FROM stats
  WHERE num_min IS NOT NULL AND num_max IS NOT NULL AND isfinite(num_min) AND isfinite(num_max)
),
probe AS (SELECT num_min, num_max FROM bounded WHERE table_name = 'customer' AND col_name = 'c_acctbal'),
scored AS (
  SELECT s.table_name, s.col_name, s.num_min, s.num_max,
         (least(p.num_max, s.num_max) - greatest(p.num_min, s.num_min)) / (greatest(p.num_max, s.num_max) - least(p.num_min, s.num_min)) AS iou
  FROM bounded s, probe p
  WHERE least(p.num_max, s.num_max) - greatest(p.num_min, s.num_min) > 0
)
SELECT table_name, col_name, iou FROM scored WHERE iou > 0.1
