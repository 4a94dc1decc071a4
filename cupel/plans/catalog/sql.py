"""DuckDB reference queries that the tests use to verify the catalog results."""

from cupel.plans.duckdb_terms import finite, divide_half_up, trimmed

_PRODUCTS = f"""
products AS (
    SELECT p_partkey AS product_id, p_type AS category, {finite("p_retailprice")} AS price,
        count(*) OVER () AS catalogue_size
    FROM part)
"""

STAR_QUARTER_REVENUE = """
SELECT p_type AS category, n_name AS country, count(*) AS line_count,
    count(DISTINCT o_orderkey) AS order_count, sum(l_extendedprice) AS revenue,
    avg(l_extendedprice) AS avg_ticket
FROM lineitem
JOIN orders ON o_orderkey = l_orderkey
JOIN part ON p_partkey = l_partkey
JOIN customer ON c_custkey = o_custkey
JOIN nation ON n_nationkey = c_nationkey
WHERE year(o_orderdate) = 1997 AND quarter(o_orderdate) = 1
GROUP BY 1, 2
"""

CATALOG_CATEGORY_PROFILE = f"""
WITH {_PRODUCTS}
SELECT category, count(*) AS products,
    {divide_half_up("100 * count(*)", "max(catalogue_size)", 5, 2)} AS share_pct,
    avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price
FROM products GROUP BY 1 HAVING count(*) > 10
"""

CATALOG_PRICE_BANDS = f"""
WITH {_PRODUCTS}
SELECT category,
    CASE WHEN price < 920 THEN 'economico' WHEN price < 950 THEN 'medio'
        WHEN price >= 950 THEN 'premium' ELSE 'sin precio' END AS band,
    count(*) AS products, min(price) AS min_price, max(price) AS max_price
FROM products GROUP BY 1, 2
"""

CATALOG_PRODUCT_SEARCH = """
WITH found AS (
    SELECT 'price' AS search_name, * FROM part WHERE p_retailprice > 30
    UNION ALL
    SELECT 'prefix', * FROM part WHERE p_retailprice > 910 AND starts_with(p_name, 'b'))
SELECT search_name, p_partkey AS product_id, p_name AS product_name, p_retailprice AS price,
    row_number() OVER (PARTITION BY search_name ORDER BY price DESC, product_id) AS position
FROM found WHERE isfinite(price)
"""

CATALOG_TOP_PRODUCTS = f"""
WITH {_PRODUCTS},
sold AS (
    SELECT l_partkey AS product_id, sum({finite("l_quantity")}) AS units FROM lineitem
    WHERE l_partkey IS NOT NULL GROUP BY 1 HAVING units IS NOT NULL
    ORDER BY units DESC, product_id LIMIT 10)
SELECT 'units' AS board, product_id, category,
    row_number() OVER (ORDER BY units DESC, product_id)::INTEGER AS position, units AS value
FROM sold LEFT JOIN products USING (product_id)
UNION ALL
SELECT 'price', product_id, category,
    row_number() OVER (PARTITION BY category ORDER BY price DESC, product_id)::INTEGER AS place,
    price
FROM products WHERE price IS NOT NULL QUALIFY place <= 3
"""

CATALOG_CUSTOMER_DIRECTORY = f"""
SELECT c_custkey AS customer_id, c_name AS name,
    coalesce(upper({trimmed("n_name")}), 'SIN DATO') AS country,
    count(o_orderkey) AS orders, max(o_orderdate)::DATE AS last_order
FROM customer
LEFT JOIN nation ON n_nationkey = c_nationkey
LEFT JOIN orders ON o_custkey = c_custkey
GROUP BY 1, 2, 3
"""
