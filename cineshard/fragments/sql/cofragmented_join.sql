WITH all_keys AS (
  SELECT l_orderkey AS id FROM lineitem UNION SELECT o_orderkey FROM orders
), homes AS (
  SELECT id, CAST(min(i) AS INTEGER) AS fragment
  FROM (SELECT id, CAST(min(id) OVER () AS HUGEINT) AS lo, max(id) OVER () AS hi FROM all_keys)
  JOIN range(5) t(i) ON 5 * (id - lo) <= (i + 1) * (hi - lo)
  GROUP BY id
)
SELECT fragment, l_orderkey, l_linenumber, l_partkey, l_extendedprice, o_orderkey AS o_orderkey1,
       o_custkey AS o_custkey1, o_orderstatus AS o_orderstatus1, o_totalprice AS o_totalprice1
FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN homes ON id = o_orderkey
