"""Market-basket jobs over ``order_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retail_lens.operators import baskets
from retail_lens.sources import tables

#: The carrier bag: on about a tenth of all lines, it would join everything.
CARRIER_BAG_SKU = "SKU-000001"


def frequent_sku_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SKU pairs bought together in at least 3 orders and 0.05% of all orders."""
    return baskets.frequent_pairs(tables.order_lines(spark, tables_dir), min_orders=3, min_support=0.0005)


FREQUENT_SKU_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT order_id, sku_id FROM order_lines WHERE sku_id IS NOT NULL),
n AS (SELECT count(DISTINCT order_id) AS n FROM order_lines),
s AS (SELECT sku_id, count(*) AS c FROM b GROUP BY 1),
p AS (SELECT x.sku_id AS sku_a, y.sku_id AS sku_b, count(*) AS orders
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.sku_id < y.sku_id GROUP BY 1, 2)
SELECT p.sku_a, p.sku_b, CAST(p.orders AS BIGINT) AS orders, p.orders / n.n AS support,
       p.orders / sa.c AS confidence_ab, p.orders / sb.c AS confidence_ba
FROM p, n, s sa, s sb
WHERE sa.sku_id = p.sku_a AND sb.sku_id = p.sku_b AND p.orders >= 3 AND p.orders >= 0.0005 * n.n"""


def customer_sku_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten products for each customer that often share a basket with what they already buy."""
    return baskets.recommend_skus(tables.order_lines(spark, tables_dir), frequent_sku_pairs(spark, tables_dir))


CUSTOMER_SKU_RECOMMENDATIONS_SQL = f"""
WITH pairs AS ({FREQUENT_SKU_PAIRS_SQL}),
rules AS (SELECT sku_a AS because_sku, sku_b AS sku_id, confidence_ab AS score FROM pairs
          UNION ALL SELECT sku_b, sku_a, confidence_ba FROM pairs),
owned AS (SELECT DISTINCT user_id, sku_id FROM order_lines WHERE user_id IS NOT NULL AND sku_id IS NOT NULL),
reasons AS (SELECT o.user_id, r.*, row_number() OVER (PARTITION BY o.user_id, r.sku_id
                                                      ORDER BY r.score DESC, r.because_sku) AS place
            FROM owned o JOIN rules r ON o.sku_id = r.because_sku),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, sku_id) AS INTEGER) AS rank
           FROM reasons WHERE place = 1 AND (user_id, sku_id) NOT IN (SELECT (user_id, sku_id) FROM owned))
SELECT user_id, rank, sku_id, score, because_sku FROM ranked WHERE rank <= 10"""


def sku_co_purchase_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of SKUs bought together in at least 3 orders (carrier bag excluded)."""
    return baskets.co_purchase_components(tables.order_lines(spark, tables_dir), [CARRIER_BAG_SKU], 3)


SKU_CO_PURCHASE_COMPONENTS_SQL = """
WITH RECURSIVE
b AS (SELECT DISTINCT order_id, sku_id FROM order_lines WHERE sku_id IS NOT NULL AND sku_id <> 'SKU-000001'),
nodes AS (SELECT DISTINCT sku_id FROM b),
e AS (SELECT x.sku_id AS a, y.sku_id AS c FROM b x JOIN b y ON x.order_id = y.order_id AND x.sku_id < y.sku_id
      GROUP BY 1, 2 HAVING count(*) >= 3),
u AS (SELECT a, c FROM e UNION SELECT c, a FROM e),
reach(node, r) AS (SELECT sku_id, sku_id FROM nodes
                   UNION SELECT reach.node, u.c FROM reach JOIN u ON u.a = reach.r),
comp AS (SELECT node AS sku_id, min(r) AS component FROM reach GROUP BY 1)
SELECT sku_id, component, CAST(count(*) OVER (PARTITION BY component) AS BIGINT) AS size FROM comp"""


def follow_up_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that at least 5% of all customers bought one after another on later visits."""
    return baskets.follow_up_patterns(tables.order_lines(spark, tables_dir))
