"""Order- and customer-level jobs over ``order_lines``.

Orders follow the dashboard's grouping: lines of a customer's order in one
purchase month.  Anonymous lines (NULL ``user_id``) are dropped from the
order roll-up; ``true_order_kpis`` keeps them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_lens.functions.columns import month_key, revenue
from retail_lens.operators import orders, quantiles
from retail_lens.operators.ranking import number_top
from retail_lens.plans.sql_parts import MONTH, REVENUE
from retail_lens.sources import tables


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.order_lines(spark, tables_dir)


def _rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.order_rollup(_lines(spark, tables_dir), measure=revenue())


def order_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per (order_id, month, customer) with revenue and units."""
    return _rollup(spark, tables_dir)


ORDER_ROLLUP_SQL = f"""
SELECT order_id, {MONTH} AS order_month, user_id,
       CAST(coalesce(sum({REVENUE}), 0) AS DOUBLE) AS order_revenue,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS order_units
FROM order_lines WHERE user_id IS NOT NULL GROUP BY 1, 2, 3"""


def first_purchase_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer order flagged when it falls in the customer's first purchase month."""
    return orders.first_purchase_flags(_rollup(spark, tables_dir))


FIRST_PURCHASE_FLAGS_SQL = f"""
WITH o AS ({ORDER_ROLLUP_SQL}),
f AS (SELECT user_id, min(order_month) AS first_month FROM o GROUP BY 1)
SELECT o.order_id, o.order_month, o.user_id, o.order_revenue, o.order_units, f.first_month,
       CAST(CASE WHEN o.order_month IS NOT DISTINCT FROM f.first_month THEN 1 ELSE 0 END AS INTEGER) AS is_new
FROM o LEFT JOIN f USING (user_id)"""


def new_customer_share_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, the share of customer orders that are first-month orders."""
    return orders.new_customer_share(orders.first_purchase_flags(_rollup(spark, tables_dir)))


NEW_CUSTOMER_SHARE_BY_MONTH_SQL = f"""
WITH x AS ({FIRST_PURCHASE_FLAGS_SQL})
SELECT order_month, CAST(avg(is_new) AS DOUBLE) AS new_customer_share, CAST(count(*) AS BIGINT) AS orders
FROM x GROUP BY 1"""


#: The cities of the filtered new-customer share.
SHARE_CITIES = ["Marsa Nahr", "Wadi Sahil"]


def filtered_new_customer_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New-customer share by month within a city selection; a first purchase is the first within it."""
    selected = _lines(spark, tables_dir).where(F.col("city").isin(SHARE_CITIES))
    return orders.new_customer_share(orders.first_purchase_flags(orders.order_rollup(selected, measure=revenue())))


FILTERED_NEW_CUSTOMER_SHARE_SQL = NEW_CUSTOMER_SHARE_BY_MONTH_SQL.replace(
    "FROM order_lines WHERE", "FROM order_lines WHERE city IN ('Marsa Nahr', 'Wadi Sahil') AND")


def _histogram_sql(column: str) -> str:
    return f"""
WITH o AS ({ORDER_ROLLUP_SQL}),
v AS (SELECT CAST({column} AS DOUBLE) AS x FROM o WHERE {column} IS NOT NULL),
s AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS n FROM v),
b AS (SELECT CASE WHEN s.hi > s.lo THEN least(CAST(floor((x - s.lo) * 30 / (s.hi - s.lo)) AS INTEGER), 29) ELSE 0 END
             AS bin FROM v, s),
c AS (SELECT bin, count(*) AS cnt FROM b GROUP BY 1),
spine AS (SELECT CAST(i AS INTEGER) AS bin FROM range(30) t(i), s
          WHERE s.n > 0 AND (i = 0 OR s.hi > s.lo))
SELECT spine.bin,
       CAST(CASE WHEN s.hi > s.lo THEN s.lo + spine.bin * (s.hi - s.lo) / 30 ELSE s.lo END AS DOUBLE) AS lower,
       CAST(CASE WHEN s.hi > s.lo THEN s.lo + (spine.bin + 1) * (s.hi - s.lo) / 30 ELSE s.lo END AS DOUBLE) AS upper,
       CAST(coalesce(c.cnt, 0) AS BIGINT) AS count
FROM spine CROSS JOIN s LEFT JOIN c USING (bin)"""


def order_revenue_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order revenue in 30 equal-width bins."""
    return orders.histogram(_rollup(spark, tables_dir), "order_revenue", 30)


ORDER_REVENUE_HISTOGRAM_SQL = _histogram_sql("order_revenue")


def order_units_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units per order in 30 equal-width bins."""
    return orders.histogram(_rollup(spark, tables_dir), "order_units", 30)


ORDER_UNITS_HISTOGRAM_SQL = _histogram_sql("order_units")


def true_order_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-order revenue and unit means over all orders, anonymous ones included."""
    return orders.true_order_kpis(_lines(spark, tables_dir), measure=revenue())


TRUE_ORDER_KPIS_SQL = f"""
SELECT CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(coalesce(sum({REVENUE}), 0) AS DOUBLE) AS total_revenue,
       CAST(sum(quantity) AS BIGINT) AS total_units,
       CASE WHEN count(DISTINCT order_id) > 0 THEN coalesce(sum({REVENUE}), 0) / count(DISTINCT order_id) END
         AS avg_order_value,
       CASE WHEN count(DISTINCT order_id) > 0 THEN sum(quantity) / count(DISTINCT order_id) END AS avg_units_per_order
FROM order_lines"""


def order_value_deciles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact nearest-rank deciles of order revenue over all orders."""
    lines = _lines(spark, tables_dir)
    per_order = lines.groupBy("order_id").agg(F.coalesce(F.sum(revenue()), F.lit(0.0)).alias("order_revenue"))
    return quantiles.deciles(per_order, "order_revenue")


ORDER_VALUE_DECILES_SQL = f"""
WITH o AS (SELECT order_id, coalesce(sum({REVENUE}), 0) AS order_revenue FROM order_lines GROUP BY 1),
r AS (SELECT order_revenue, row_number() OVER (ORDER BY order_revenue) AS pos, count(*) OVER () AS n FROM o)
SELECT CAST(d AS INTEGER) AS decile, CAST(order_revenue AS DOUBLE) AS order_revenue
FROM r, range(1, 10) t(d) WHERE pos = CAST(ceil(d * n / 10.0) AS BIGINT)"""


def basket_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many orders have 1, 2, 3... distinct lines."""
    return orders.basket_size_distribution(_lines(spark, tables_dir))


BASKET_SIZE_DISTRIBUTION_SQL = """
SELECT CAST(n AS BIGINT) AS lines_per_order, CAST(count(*) AS BIGINT) AS orders
FROM (SELECT order_id, count(DISTINCT line_no) AS n FROM order_lines GROUP BY 1) GROUP BY 1"""


def customer_order_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers placed 1, 2, 3... distinct orders."""
    return orders.customer_order_frequency(_lines(spark, tables_dir))


CUSTOMER_ORDER_FREQUENCY_SQL = """
SELECT CAST(n AS BIGINT) AS orders_per_customer, CAST(count(*) AS BIGINT) AS customers
FROM (SELECT user_id, count(DISTINCT order_id) AS n FROM order_lines WHERE user_id IS NOT NULL GROUP BY 1)
GROUP BY 1"""


def customer_value_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: orders, lines, revenue, first and last purchase time."""
    return orders.customer_value_summary(_lines(spark, tables_dir), measure=revenue())


CUSTOMER_VALUE_SUMMARY_SQL = f"""
SELECT user_id, CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(count(*) AS BIGINT) AS lines,
       CAST(coalesce(sum({REVENUE}), 0) AS DOUBLE) AS revenue,
       min(order_datetime) AS first_order_at, max(order_datetime) AS last_order_at
FROM order_lines WHERE user_id IS NOT NULL GROUP BY 1"""


def monthly_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active customers per month by month of first purchase."""
    return orders.monthly_cohort_retention(_lines(spark, tables_dir))


MONTHLY_COHORT_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT user_id, {MONTH} AS order_month FROM order_lines
           WHERE user_id IS NOT NULL AND order_datetime IS NOT NULL),
c AS (SELECT user_id, min(order_month) AS cohort_month FROM a GROUP BY 1)
SELECT c.cohort_month, a.order_month,
       CAST(datediff('month', CAST(c.cohort_month || '-01' AS DATE), CAST(a.order_month || '-01' AS DATE)) AS INTEGER)
         AS months_since,
       CAST(count(*) AS BIGINT) AS customers
FROM a JOIN c USING (user_id) GROUP BY 1, 2"""


# --- Approximate answers -----------------------------------------------------

def approx_unique_customers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct customers per purchase month from HyperLogLog++ sketches (1% standard error)."""
    lines = _lines(spark, tables_dir).where(F.col("user_id").isNotNull())
    return (lines.groupBy(month_key("order_datetime").alias("order_month"))
            .agg(F.approx_count_distinct("user_id", 0.01).cast("bigint").alias("customers")))


def approx_order_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of order revenue from a mergeable quantile summary."""
    lines = _lines(spark, tables_dir)
    per_order = lines.groupBy("order_id").agg(F.coalesce(F.sum(revenue()), F.lit(0.0)).alias("order_revenue"))
    return quantiles.approx_quantiles(per_order, "order_revenue", [0.5, 0.9, 0.99])


def approx_top_skus(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The 20 SKUs on the most lines.

    Line counts per SKU are a partial aggregate with one row per SKU and map
    task, so the count is exact at the cost of an approximate one; the
    carrier-bag SKU on a tenth of the lines adds nothing to the shuffle.
    """
    counts = (_lines(spark, tables_dir).where(F.col("sku_id").isNotNull())
              .groupBy("sku_id").agg(F.count("*").cast("bigint").alias("lines")))
    top = counts.orderBy(F.desc("lines"), F.asc("sku_id")).limit(k)
    return number_top(top, "sku_id", "lines").select("rank", "sku_id", "lines")
