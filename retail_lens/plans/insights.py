"""Jobs that explain sales to decision makers, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_lens.functions.columns import age_band, revenue
from retail_lens.operators import insights, summaries
from retail_lens.operators.lines import apply_corrections, dedupe_lines
from retail_lens.plans.sql_parts import AGE_BAND, MONTH, nan_to_null
from retail_lens.plans.trusted import TRUSTED_SALES_LINES_SQL, trusted_table
from retail_lens.session import output_folder
from retail_lens.sources import storage, tables

_TRUSTED_SQL = TRUSTED_SALES_LINES_SQL.replace("SELECT p.order_id", "SELECT p.channel, p.age, p.order_id")


def revenue_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why each department's revenue changed from 2023 to 2024: price, volume, mix, new and dropped products."""
    lines = trusted_table(spark, tables_dir, ["department", "sku_id", "order_datetime", "quantity", "line_value_aed"])
    sold = lines.where("sku_id is not null and line_value_aed is not null and quantity > 0")
    return insights.revenue_drivers(sold, 2023, 2024)


REVENUE_CHANGE_DRIVERS_SQL = f"""
WITH t AS ({_TRUSTED_SQL}),
l AS (SELECT *, year(order_datetime) AS y FROM t
      WHERE sku_id IS NOT NULL AND line_value_aed IS NOT NULL AND quantity > 0 AND year(order_datetime) IN (2023, 2024)),
s AS (SELECT department, sku_id, sum(line_value_aed) FILTER (y = 2023) AS r0, sum(quantity) FILTER (y = 2023) AS u0,
             sum(line_value_aed) FILTER (y = 2024) AS r1, sum(quantity) FILTER (y = 2024) AS u1 FROM l GROUP BY 1, 2),
d AS (SELECT department, coalesce(sum(r0), 0) AS a, coalesce(sum(r1), 0) AS b,
             coalesce(sum(r1) FILTER (u0 IS NULL), 0) AS new_skus, coalesce(-sum(r0) FILTER (u1 IS NULL), 0) AS dropped_skus,
             coalesce(sum(r1 - u1 * r0 / u0), 0) AS price,
             coalesce((sum(u1) FILTER (u0 IS NOT NULL) - sum(u0) FILTER (u1 IS NOT NULL)) * sum(r0) FILTER (u1 IS NOT NULL)
                      / sum(u0) FILTER (u1 IS NOT NULL), 0) AS volume,
             coalesce(sum(r1 - r0), 0) AS change
      FROM s GROUP BY 1)
SELECT department, round(a, 2) AS revenue_2023, round(b, 2) AS revenue_2024, round(price, 2) AS price,
       round(volume, 2) AS volume, round(change - price - volume, 2) AS mix, round(new_skus, 2) AS new_skus,
       round(dropped_skus, 2) AS dropped_skus
FROM d"""


def underpenetrated_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue of each customer segment in the 12 leading categories against what its spending suggests."""
    lines = trusted_table(spark, tables_dir, ["category", "gender", "age", "line_value_aed"])
    return insights.segment_penetration(lines.withColumn("age_group", age_band()))


UNDERPENETRATED_SEGMENTS_SQL = f"""
WITH t AS ({_TRUSTED_SQL}),
l AS (SELECT category, gender, {AGE_BAND} AS age_group, coalesce(line_value_aed, 0) AS v FROM t),
k AS (SELECT * FROM l WHERE category IS NOT NULL AND gender IS NOT NULL AND age_group IS NOT NULL),
c AS (SELECT category, sum(v) AS c FROM k GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 12),
s AS (SELECT gender, age_group, sum(v) AS s FROM k GROUP BY 1, 2),
r AS (SELECT category, gender, age_group, sum(v) AS revenue FROM k GROUP BY 1, 2, 3),
e AS (SELECT c.category, s.gender, s.age_group, coalesce(r.revenue, 0) AS revenue,
             c.c * s.s / nullif((SELECT sum(v) FROM k), 0) AS expected_revenue
      FROM c CROSS JOIN s LEFT JOIN r USING (category, gender, age_group))
SELECT *, 100 * revenue / nullif(expected_revenue, 0) AS index_pct FROM e"""


def unusual_department_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a department sold far more or less than is usual for that weekday."""
    return insights.unusual_days(trusted_table(spark, tables_dir, ["department", "order_datetime", "line_value_aed"]))


UNUSUAL_DEPARTMENT_DAYS_SQL = f"""
WITH t AS ({_TRUSTED_SQL}),
l AS (SELECT department, CAST(order_datetime AS DATE) AS order_date, coalesce(line_value_aed, 0) AS v FROM t
      WHERE department IS NOT NULL AND order_datetime IS NOT NULL),
d AS (SELECT DISTINCT department, CAST(day AS DATE) AS order_date
      FROM l, (SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS day FROM l)),
r AS (SELECT department, order_date, CAST(round(coalesce(sum(v), 0) * 100) AS BIGINT) AS x
      FROM d LEFT JOIN l USING (department, order_date) GROUP BY 1, 2),
m AS (SELECT *, median(x) OVER (PARTITION BY department, isodow(order_date)) AS m FROM r),
s AS (SELECT *, median(abs(x - m)) OVER (PARTITION BY department, isodow(order_date)) AS s FROM m)
SELECT department, order_date, x / 100 AS revenue, m / 100 AS typical_revenue, s / 100 AS spread,
       CASE WHEN x > m THEN 'high' ELSE 'low' END AS direction
FROM s WHERE abs(x - m) > 5 * s"""


def second_purchase_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How soon new customers of each channel buy again, counting those still to return for as long as they were seen."""
    return insights.second_purchase_curve(tables.order_lines(spark, tables_dir))


SECOND_PURCHASE_CURVE_SQL = """
WITH l AS (SELECT * FROM order_lines WHERE user_id IS NOT NULL AND order_datetime IS NOT NULL),
o AS (SELECT user_id, order_id, min(order_datetime) AS t, min(channel) AS channel FROM l GROUP BY 1, 2),
n AS (SELECT *, row_number() OVER w AS i, lead(t) OVER w AS again FROM o WINDOW w AS (PARTITION BY user_id ORDER BY t, order_id)),
c AS (SELECT channel AS first_channel, again IS NOT NULL AS back,
             date_diff('day', CAST(t AS DATE), CAST(coalesce(again, (SELECT max(order_datetime) FROM l)) AS DATE)) AS day
      FROM n WHERE i = 1),
d AS (SELECT DISTINCT first_channel, day FROM c WHERE back),
r AS (SELECT d.first_channel, d.day, count(*) AS at_risk, count(*) FILTER (c.back AND c.day = d.day) AS returned
      FROM d JOIN c ON c.first_channel IS NOT DISTINCT FROM d.first_channel AND c.day >= d.day GROUP BY 1, 2)
SELECT first_channel, CAST(day AS INTEGER) AS day, at_risk, returned,
       1 - product(1 - returned / at_risk) OVER (PARTITION BY first_channel ORDER BY day) AS returned_share
FROM r"""


def sales_cube(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Revenue, orders and customers by department, channel, city and month with all subtotals, written as a table.

    Rows are sorted by subset and then by dimension, so that a dashboard's filter reads few of them.
    """
    lines = trusted_table(spark, tables_dir, ["department", "channel", "city", "order_datetime", "order_id", "user_id",
                                              "quantity", "line_value_aed"])
    cube = insights.sales_cube(lines).orderBy("grouped_by", *insights.CUBE)
    return storage.write_table(cube, f"{output_folder(spark, 'sales_cube', output_dir)}/cube")


_SUBSET = ", ".join(f"CASE WHEN grouping({c}) = 0 THEN '{c}' END" for c in insights.CUBE)

SALES_CUBE_SQL = f"""
WITH t AS (SELECT *, {MONTH} AS order_month FROM ({_TRUSTED_SQL}))
SELECT concat_ws(',', {_SUBSET}) AS grouped_by, department, channel, city, order_month, count(*) AS lines,
       coalesce(sum(line_value_aed), 0) AS revenue, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       count(DISTINCT order_id) AS orders, count(DISTINCT user_id) AS customers
FROM t GROUP BY CUBE (department, channel, city, order_month)"""


def customers_by_month_range(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Unique customers of any range of months, estimated from stored monthly summaries."""
    folder = output_folder(spark, "customer_sketches", output_dir)
    sketches = summaries.monthly_customer_sketches(tables.order_lines(spark, tables_dir))
    return summaries.customers_in_ranges(storage.write_table(sketches, f"{folder}/months"))


#: Lines that auditors look at.
AUDITED_LINES = 1000


def revenue_audit_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A sample of corrected sales lines for auditors, large ones more likely, that stands for total revenue."""
    narrow = tables.order_lines(spark, tables_dir).select(
        "order_id", "line_no", "ingested_at", "returned", "return_reason", "return_value_aed", "line_value_aed")
    lines = apply_corrections(dedupe_lines(narrow, with_copies=False), tables.line_corrections(spark, tables_dir))
    valued = lines.select("order_id", "line_no", revenue().alias("line_value_aed"))
    return (summaries.value_sample(valued, "line_value_aed", ["order_id", "line_no"], AUDITED_LINES)
            .withColumnRenamed("represents", "represents_aed"))


def revenue_by_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's net revenue as it stood at every later month-end close, and how it was restated."""
    return insights.revenue_by_close(tables.order_lines(spark, tables_dir), tables.line_corrections(spark, tables_dir))


REVENUE_BY_CLOSE_SQL = f"""
WITH e AS (SELECT date_trunc('month', min(ingested_at)) + INTERVAL 1 MONTH AS a, date_trunc('month', greatest(max(ingested_at),
             (SELECT max(corrected_at) FROM line_corrections))) + INTERVAL 1 MONTH AS b FROM order_lines),
c AS (SELECT CAST(unnest(generate_series(a, b, INTERVAL 1 MONTH)) AS DATE) AS close_date FROM e),
l AS (SELECT close_date, order_lines.* FROM c JOIN order_lines ON ingested_at < close_date
      QUALIFY row_number() OVER (PARTITION BY close_date, order_id, line_no ORDER BY ingested_at DESC) = 1),
w AS (SELECT close_date, line_corrections.* FROM c JOIN line_corrections ON corrected_at < close_date
      QUALIFY row_number() OVER (PARTITION BY close_date, order_id, line_no ORDER BY corrected_at DESC, correction_id DESC) = 1),
n AS (SELECT l.close_date, {MONTH} AS month, {nan_to_null("coalesce(w.line_value_aed, l.line_value_aed)")} AS v,
             {nan_to_null("coalesce(w.return_value_aed, l.return_value_aed)")} AS r
      FROM l LEFT JOIN w USING (close_date, order_id, line_no)),
s AS (SELECT close_date, month, count(*) AS lines, round(coalesce(sum(v), 0) - coalesce(sum(r), 0), 2) AS revenue FROM n
      WHERE month < strftime(close_date, '%Y-%m') GROUP BY 1, 2)
SELECT *, round(revenue - lag(revenue) OVER (PARTITION BY month ORDER BY close_date), 2) AS change FROM s"""
