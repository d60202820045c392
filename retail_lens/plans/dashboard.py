"""Dashboard panels over ``order_lines``: KPIs, rankings, shares, profiles, matrices.

All panels read every ``order_lines`` row, repeats included, with revenue =
``line_value_aed`` and NaN treated as NULL.  Text keys are compared exactly
as stored, so "Marsa Nahr" and "marsa nahr" are different cities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_lens.functions.columns import age_band, month_key, revenue
from retail_lens.operators import aggregates, matrices, ranking
from retail_lens.operators.filters import apply_filters
from retail_lens.operators.timeseries import month_over_month, rolling_months
from retail_lens.plans.sql_parts import AGE_BAND, MONTH, REVENUE, is_nan, share_with_others_sql, top_n_sql
from retail_lens.sources import tables


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.order_lines(spark, tables_dir)


# --- KPIs -------------------------------------------------------------------

def sales_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total revenue and units, with per-line means (the dashboard's "per order")."""
    return aggregates.sales_kpis(_lines(spark, tables_dir), revenue(), "quantity")


SALES_KPIS_SQL = f"""
SELECT CAST(coalesce(sum({REVENUE}), 0) AS DOUBLE) AS total_revenue,
       CAST(avg({REVENUE}) AS DOUBLE) AS avg_order_value,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_units,
       CAST(avg(quantity) AS DOUBLE) AS avg_units_per_order
FROM order_lines"""


def customer_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct customers and the share with more than one line."""
    return aggregates.customer_kpis(_lines(spark, tables_dir), "user_id")


CUSTOMER_KPIS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS unique_customers,
       CAST(avg(CASE WHEN n > 1 THEN 1 ELSE 0 END) AS DOUBLE) AS repeat_customer_rate
FROM (SELECT user_id, count(*) AS n FROM order_lines WHERE user_id IS NOT NULL GROUP BY user_id)"""


# --- Time profiles ----------------------------------------------------------

def monthly_revenue_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per purchase month (derived from order_datetime, never the stored copy)."""
    return aggregates.monthly_trend(_lines(spark, tables_dir), "order_datetime", revenue())


MONTHLY_REVENUE_TREND_SQL = f"""
SELECT {MONTH} AS order_month, CAST(coalesce(sum({REVENUE}), 0) AS DOUBLE) AS value
FROM order_lines GROUP BY 1"""


def weekday_revenue_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per weekday, seven rows Monday..Sunday, NULL for a weekday without lines."""
    return aggregates.weekday_profile(_lines(spark, tables_dir), "order_datetime", revenue())


WEEKDAY_REVENUE_PROFILE_SQL = f"""
WITH d AS (SELECT * FROM (VALUES (0, 'Monday'), (1, 'Tuesday'), (2, 'Wednesday'), (3, 'Thursday'),
                                 (4, 'Friday'), (5, 'Saturday'), (6, 'Sunday')) t(day_index, day_of_week)),
s AS (SELECT isodow(order_datetime) - 1 AS day_index, coalesce(sum({REVENUE}), 0) AS value
      FROM order_lines WHERE order_datetime IS NOT NULL GROUP BY 1)
SELECT CAST(d.day_index AS INTEGER) AS day_index, d.day_of_week, CAST(s.value AS DOUBLE) AS value
FROM d LEFT JOIN s USING (day_index) ORDER BY day_index"""


def hourly_revenue_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per observed hour of purchase."""
    return aggregates.hourly_profile(_lines(spark, tables_dir), "order_datetime", revenue())


HOURLY_REVENUE_PROFILE_SQL = f"""
SELECT CAST(hour(order_datetime) AS INTEGER) AS hour_of_day, CAST(coalesce(sum({REVENUE}), 0) AS DOUBLE) AS value
FROM order_lines WHERE order_datetime IS NOT NULL GROUP BY 1"""


def month_over_month_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue with the previous calendar month's revenue and growth percent."""
    return month_over_month(_lines(spark, tables_dir), "order_datetime", revenue())


MONTH_OVER_MONTH_GROWTH_SQL = f"""
WITH m AS (SELECT {MONTH} AS order_month, coalesce(sum({REVENUE}), 0) AS value
           FROM order_lines WHERE order_datetime IS NOT NULL GROUP BY 1)
SELECT m.order_month, CAST(m.value AS DOUBLE) AS value, CAST(p.value AS DOUBLE) AS prev_value,
       CAST(CASE WHEN p.value IS NOT NULL AND p.value <> 0 THEN 100.0 * (m.value - p.value) / p.value END AS DOUBLE)
         AS growth_pct
FROM m LEFT JOIN m p
  ON p.order_month = strftime(CAST(m.order_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')"""


def rolling_three_month_city_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and month, revenue over that month and the two calendar months before it."""
    return rolling_months(_lines(spark, tables_dir), "city", "order_datetime", revenue(), months=3)


ROLLING_THREE_MONTH_CITY_REVENUE_SQL = f"""
WITH m AS (SELECT city, {MONTH} AS month, coalesce(sum({REVENUE}), 0) AS value
           FROM order_lines WHERE city IS NOT NULL AND order_datetime IS NOT NULL GROUP BY 1, 2)
SELECT a.city, a.month, CAST(a.value AS DOUBLE) AS value, CAST(sum(b.value) AS DOUBLE) AS rolling_value
FROM m a JOIN m b ON a.city = b.city
  AND CAST(b.month || '-01' AS DATE) BETWEEN CAST(a.month || '-01' AS DATE) - INTERVAL 2 MONTH
                                          AND CAST(a.month || '-01' AS DATE)
GROUP BY a.city, a.month, a.value"""


def monthly_trend_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue per department, observed pairs only (NULL department and month kept)."""
    lines = _lines(spark, tables_dir)
    return (lines.groupBy("department", month_key("order_datetime").alias("order_month"))
            .agg(F.coalesce(F.sum(revenue()), F.lit(0.0)).cast("double").alias("value")))


MONTHLY_TREND_BY_DEPARTMENT_SQL = f"""
SELECT department, {MONTH} AS order_month, CAST(coalesce(sum({REVENUE}), 0) AS DOUBLE) AS value
FROM order_lines GROUP BY 1, 2"""


# --- Breakdowns -------------------------------------------------------------

def gender_age_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per gender x age band with zero rows for unobserved bands."""
    lines = _lines(spark, tables_dir).withColumn("age_group", age_band("age"))
    return aggregates.cohort_breakdown(lines, "gender", "age_group", revenue())


GENDER_AGE_REVENUE_SQL = f"""
WITH l AS (SELECT gender, {AGE_BAND} AS age_group, {REVENUE} AS rev FROM order_lines),
g AS (SELECT DISTINCT gender FROM l),
b AS (SELECT * FROM (VALUES ('<18'), ('18-24'), ('25-34'), ('35-44'), ('45-54'), ('55-64'), ('65+')) t(age_group)
      UNION ALL SELECT NULL WHERE EXISTS (SELECT 1 FROM l WHERE age_group IS NULL)),
c AS (SELECT gender, age_group, coalesce(sum(rev), 0) AS v FROM l GROUP BY 1, 2)
SELECT g.gender, b.age_group, CAST(coalesce(c.v, 0) AS DOUBLE) AS value
FROM g CROSS JOIN b
LEFT JOIN c ON c.gender IS NOT DISTINCT FROM g.gender AND c.age_group IS NOT DISTINCT FROM b.age_group"""


def avg_line_value_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean line revenue per channel and per store format (NULL keys kept)."""
    return aggregates.average_value_by_dimensions(
        _lines(spark, tables_dir), ["channel", "store_format"], revenue())


AVG_LINE_VALUE_BY_SEGMENT_SQL = f"""
SELECT 'channel' AS dimension, channel AS key, CAST(avg({REVENUE}) AS DOUBLE) AS aov FROM order_lines GROUP BY 2
UNION ALL
SELECT 'store_format', store_format, CAST(avg({REVENUE}) AS DOUBLE) FROM order_lines GROUP BY 2"""


def discount_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean line revenue at each exact per-unit discount."""
    return aggregates.discount_response(_lines(spark, tables_dir), "discount_aed", revenue())


DISCOUNT_RESPONSE_SQL = f"""
SELECT discount_aed AS discount, CAST(avg({REVENUE}) AS DOUBLE) AS aov
FROM order_lines WHERE discount_aed IS NOT NULL AND NOT {is_nan("discount_aed")} GROUP BY 1"""


def price_quantity_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares line of quantity on net unit price."""
    return aggregates.price_quantity_fit(_lines(spark, tables_dir), "unit_price_after_discount_aed", "quantity")


PRICE_QUANTITY_FIT_SQL = f"""
WITH p AS (SELECT unit_price_after_discount_aed AS x, CAST(quantity AS DOUBLE) AS y FROM order_lines
           WHERE quantity IS NOT NULL AND unit_price_after_discount_aed IS NOT NULL
             AND NOT {is_nan("unit_price_after_discount_aed")})
SELECT CAST(count(*) AS BIGINT) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_r2(y, x) END AS r2,
       min(x) AS min_price, max(x) AS max_price
FROM p"""


def price_quantity_fit_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price-quantity fit per category, to compare price sensitivity."""
    return aggregates.price_quantity_fit_by(
        _lines(spark, tables_dir), "category", "unit_price_after_discount_aed", "quantity")


PRICE_QUANTITY_FIT_BY_CATEGORY_SQL = f"""
WITH p AS (SELECT category, unit_price_after_discount_aed AS x, CAST(quantity AS DOUBLE) AS y FROM order_lines
           WHERE category IS NOT NULL AND quantity IS NOT NULL AND unit_price_after_discount_aed IS NOT NULL
             AND NOT {is_nan("unit_price_after_discount_aed")})
SELECT category, CAST(count(*) AS BIGINT) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_r2(y, x) END AS r2
FROM p GROUP BY category"""


def promo_vs_regular_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Promoted versus regular lines per category: lines, revenue, mean line revenue."""
    lines = _lines(spark, tables_dir)
    return lines.groupBy("category", "promo_used").agg(
        F.count("*").cast("bigint").alias("lines"),
        F.coalesce(F.sum(revenue()), F.lit(0.0)).cast("double").alias("revenue"),
        F.avg(revenue()).cast("double").alias("avg_line_revenue"))


PROMO_VS_REGULAR_BY_CATEGORY_SQL = f"""
SELECT category, promo_used, CAST(count(*) AS BIGINT) AS lines,
       CAST(coalesce(sum({REVENUE}), 0) AS DOUBLE) AS revenue, CAST(avg({REVENUE}) AS DOUBLE) AS avg_line_revenue
FROM order_lines GROUP BY 1, 2"""


def return_rate_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returned lines, refund value and return rate per category."""
    lines = _lines(spark, tables_dir)
    is_returned = F.col("returned") == 1
    return lines.groupBy("category").agg(
        F.count("*").cast("bigint").alias("lines"),
        F.count(F.when(is_returned, F.lit(1))).cast("bigint").alias("returned_lines"),
        F.coalesce(F.sum(F.when(is_returned, F.col("return_value_aed"))), F.lit(0.0)).cast("double").alias("refund"),
        (F.count(F.when(is_returned, F.lit(1))) / F.count("*")).cast("double").alias("return_rate"))


RETURN_RATE_BY_CATEGORY_SQL = """
SELECT category, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE returned = 1) AS BIGINT) AS returned_lines,
       CAST(coalesce(sum(return_value_aed) FILTER (WHERE returned = 1), 0) AS DOUBLE) AS refund,
       CAST(count(*) FILTER (WHERE returned = 1) AS DOUBLE) / count(*) AS return_rate
FROM order_lines GROUP BY 1"""


def stock_out_share_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of lines with a stock-out, per department and purchase month."""
    lines = _lines(spark, tables_dir).where(F.col("order_datetime").isNotNull())
    out = F.col("stock_out_flag") == 1
    return (lines.groupBy("department", month_key("order_datetime").alias("month"))
            .agg(F.count("*").cast("bigint").alias("lines"),
                 F.count(F.when(out, F.lit(1))).cast("bigint").alias("stock_out_lines"))
            .withColumn("share", (F.col("stock_out_lines") / F.col("lines")).cast("double")))


STOCK_OUT_SHARE_BY_DEPARTMENT_SQL = f"""
SELECT department, {MONTH} AS month, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE stock_out_flag = 1) AS BIGINT) AS stock_out_lines,
       CAST(count(*) FILTER (WHERE stock_out_flag = 1) AS DOUBLE) / count(*) AS share
FROM order_lines WHERE order_datetime IS NOT NULL GROUP BY 1, 2"""


def channel_mix_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per sales channel within each city and the channel's share of the city."""
    lines = _lines(spark, tables_dir).where(F.col("city").isNotNull())
    cells = lines.groupBy("city", "channel").agg(F.coalesce(F.sum(revenue()), F.lit(0.0)).alias("value"))
    city_total = F.sum("value").over(Window.partitionBy("city"))
    return cells.select("city", "channel", F.col("value").cast("double").alias("value"),
                        F.when(city_total != 0, F.col("value") * 100.0 / city_total).cast("double").alias("share_pct"))


CHANNEL_MIX_BY_CITY_SQL = f"""
WITH c AS (SELECT city, channel, coalesce(sum({REVENUE}), 0) AS value
           FROM order_lines WHERE city IS NOT NULL GROUP BY 1, 2)
SELECT city, channel, CAST(value AS DOUBLE) AS value,
       CASE WHEN sum(value) OVER (PARTITION BY city) <> 0
            THEN 100.0 * value / sum(value) OVER (PARTITION BY city) END AS share_pct
FROM c"""


# --- Matrices ---------------------------------------------------------------

def city_store_format_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue of every observed city x every observed store format, 0 for empty cells."""
    return matrices.pivot_matrix(_lines(spark, tables_dir), "city", "store_format", revenue())


CITY_STORE_FORMAT_MATRIX_SQL = f"""
WITH l AS (SELECT city, store_format, {REVENUE} AS rev FROM order_lines
           WHERE city IS NOT NULL AND store_format IS NOT NULL),
c AS (SELECT city, store_format, sum(rev) AS v FROM l GROUP BY 1, 2)
SELECT r.city, k.store_format, CAST(coalesce(c.v, 0) AS DOUBLE) AS value
FROM (SELECT DISTINCT city FROM l) r CROSS JOIN (SELECT DISTINCT store_format FROM l) k
LEFT JOIN c ON c.city = r.city AND c.store_format = k.store_format"""


def weekday_hour_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue by weekday (forced Monday..Sunday) and observed hour of purchase."""
    return matrices.daypart_matrix(_lines(spark, tables_dir), "order_datetime", revenue())


WEEKDAY_HOUR_MATRIX_SQL = f"""
WITH l AS (SELECT isodow(order_datetime) - 1 AS d, hour(order_datetime) AS h, {REVENUE} AS rev
           FROM order_lines WHERE order_datetime IS NOT NULL),
days AS (SELECT * FROM (VALUES (0, 'Monday'), (1, 'Tuesday'), (2, 'Wednesday'), (3, 'Thursday'),
                               (4, 'Friday'), (5, 'Saturday'), (6, 'Sunday')) t(day_index, day_of_week)),
c AS (SELECT d, h, sum(rev) AS v FROM l GROUP BY 1, 2)
SELECT CAST(days.day_index AS INTEGER) AS day_index, days.day_of_week, CAST(hours.h AS INTEGER) AS hour_of_day,
       CAST(CASE WHEN days.day_index IN (SELECT d FROM l) THEN coalesce(c.v, 0) END AS DOUBLE) AS value
FROM days CROSS JOIN (SELECT DISTINCT h FROM l) hours
LEFT JOIN c ON c.d = days.day_index AND c.h = hours.h"""


def channel_hour_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue of every observed channel x every observed hour, 0 for empty cells."""
    lines = _lines(spark, tables_dir).where(F.col("channel").isNotNull())
    return matrices.hour_matrix(lines, "channel", "order_datetime", revenue())


CHANNEL_HOUR_MATRIX_SQL = f"""
WITH l AS (SELECT channel, hour(order_datetime) AS h, {REVENUE} AS rev FROM order_lines
           WHERE channel IS NOT NULL AND order_datetime IS NOT NULL),
c AS (SELECT channel, h, sum(rev) AS v FROM l GROUP BY 1, 2)
SELECT r.channel, CAST(k.h AS INTEGER) AS hour_of_day, CAST(coalesce(c.v, 0) AS DOUBLE) AS value
FROM (SELECT DISTINCT channel FROM l) r CROSS JOIN (SELECT DISTINCT h FROM l) k
LEFT JOIN c ON c.channel = r.channel AND c.h = k.h"""


# --- Rankings ---------------------------------------------------------------

def top_departments_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 15 departments with the largest revenue."""
    return ranking.top_groups(_lines(spark, tables_dir), "department", revenue(), 15)


TOP_DEPARTMENTS_BY_REVENUE_SQL = top_n_sql("department", 15)


def top_cities_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 15 cities with the largest revenue, spellings as stored."""
    return ranking.top_groups(_lines(spark, tables_dir), "city", revenue(), 15)


TOP_CITIES_BY_REVENUE_SQL = top_n_sql("city", 15)


def top_brands_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 15 brands with the largest revenue."""
    return ranking.top_groups(_lines(spark, tables_dir), "brand", revenue(), 15)


TOP_BRANDS_BY_REVENUE_SQL = top_n_sql("brand", 15)


def top_categories_by_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 15 categories with the most units sold."""
    return ranking.top_groups_by_units(_lines(spark, tables_dir), "category", "quantity", 15)


TOP_CATEGORIES_BY_UNITS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY units DESC, category ASC NULLS LAST) AS INTEGER) AS rank, category, units
FROM (SELECT category, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units FROM order_lines GROUP BY category)
ORDER BY units DESC, category ASC NULLS LAST LIMIT 15"""


def campaign_revenue_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 15 campaigns with the largest revenue, with their line counts."""
    lines = _lines(spark, tables_dir)
    sums = lines.groupBy("campaign").agg(
        F.coalesce(F.sum(revenue()), F.lit(0.0)).cast("double").alias("value"),
        F.count("*").cast("bigint").alias("lines"))
    top = sums.orderBy(F.desc("value"), F.asc_nulls_last("campaign")).limit(15)
    return ranking.number_top(top, "campaign", "value").select("rank", "campaign", "value", "lines")


CAMPAIGN_REVENUE_RANKING_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY value DESC, campaign ASC NULLS LAST) AS INTEGER) AS rank,
       campaign, value, lines
FROM (SELECT campaign, CAST(coalesce(sum({REVENUE}), 0) AS DOUBLE) AS value, CAST(count(*) AS BIGINT) AS lines
      FROM order_lines GROUP BY campaign)
ORDER BY value DESC, campaign ASC NULLS LAST LIMIT 15"""


def top_skus_per_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 SKUs with the largest revenue within each department."""
    return ranking.top_n_per_group(_lines(spark, tables_dir), "department", "sku_id", revenue(), 10)


TOP_SKUS_PER_DEPARTMENT_SQL = f"""
SELECT department, CAST(rank AS INTEGER) AS rank, sku_id, value FROM (
  SELECT department, sku_id, value,
         row_number() OVER (PARTITION BY department ORDER BY value DESC, sku_id ASC) AS rank
  FROM (SELECT department, sku_id, CAST(coalesce(sum({REVENUE}), 0) AS DOUBLE) AS value FROM order_lines
        WHERE department IS NOT NULL AND sku_id IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 10"""


def top_contributor_by_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each dashboard dimension, the largest revenue group, its share and the caption."""
    dims = ["department", "category", "city", "brand", "channel", "nationality_group"]
    return ranking.top_contributor_by_dimension(_lines(spark, tables_dir), dims, revenue())


def _contributor_sql(dim: str) -> str:
    return f"""
SELECT '{dim}' AS dimension, key, value, share_pct,
       CASE WHEN key IS NULL THEN 'No data available for this breakdown.'
            ELSE 'Top contributor: **' || key || '** at **' || printf('%.1f', share_pct) || '%** of line_value_aed.'
       END AS note
FROM (SELECT (SELECT key FROM g ORDER BY value DESC, key ASC LIMIT 1) AS key,
             max(value) AS value,
             CASE WHEN count(*) = 0 THEN NULL WHEN sum(value) = 0 THEN 0.0 ELSE 100.0 * max(value) / sum(value) END
               AS share_pct
      FROM g)"""


TOP_CONTRIBUTOR_BY_DIMENSION_SQL = "\nUNION ALL\n".join(
    f"""SELECT * FROM (WITH g AS (SELECT CAST({d} AS VARCHAR) AS key, CAST(coalesce(sum({REVENUE}), 0) AS DOUBLE) AS value
              FROM order_lines WHERE {d} IS NOT NULL GROUP BY 1)
{_contributor_sql(d)})"""
    for d in ["department", "category", "city", "brand", "channel", "nationality_group"])


def leader_vs_runner_up_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top two cities by revenue as a ratio with its caption."""
    return ranking.leader_vs_runner_up(_lines(spark, tables_dir), "city", revenue())


LEADER_VS_RUNNER_UP_CITY_SQL = f"""
WITH g AS (SELECT city, coalesce(sum({REVENUE}), 0) AS value FROM order_lines WHERE city IS NOT NULL GROUP BY 1),
r AS (SELECT city, value, row_number() OVER (ORDER BY value DESC, city ASC) AS rn FROM g),
p AS (SELECT max(city) FILTER (WHERE rn = 1) AS leader, max(city) FILTER (WHERE rn = 2) AS runner_up,
             max(value) FILTER (WHERE rn = 1) AS v1, max(value) FILTER (WHERE rn = 2) AS v2 FROM r)
SELECT leader, runner_up,
       CAST(CASE WHEN runner_up IS NOT NULL THEN v1 / greatest(v2, 1e-9) END AS DOUBLE) AS ratio,
       CASE WHEN leader IS NULL THEN 'Insufficient groups to compare.'
            WHEN runner_up IS NULL THEN leader || ' is the only group with measurable line_value_aed.'
            ELSE leader || ' outperforms ' || runner_up || ' by ' || printf('%.2f', v1 / greatest(v2, 1e-9))
                 || '× on line_value_aed.' END AS note
FROM p"""


def category_gender_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue by gender within the 12 categories with the largest revenue."""
    return ranking.top_groups_split(_lines(spark, tables_dir), "category", "gender", revenue(), 12)


CATEGORY_GENDER_SPLIT_SQL = f"""
WITH c AS (SELECT category, gender, coalesce(sum({REVENUE}), 0) AS value FROM order_lines
           WHERE category IS NOT NULL GROUP BY 1, 2),
k AS (SELECT category FROM c GROUP BY category ORDER BY sum(value) DESC, category ASC LIMIT 12)
SELECT category, gender, CAST(value AS DOUBLE) AS value FROM c WHERE category IN (SELECT category FROM k)"""


def category_pareto(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 25 categories with the running percentage of the top-25 subtotal."""
    return ranking.pareto(_lines(spark, tables_dir), "category", revenue(), 25)


CATEGORY_PARETO_SQL = f"""
WITH t AS ({top_n_sql("category", 25)})
SELECT rank, category, value,
       CASE WHEN sum(value) OVER () <> 0
            THEN 100.0 * sum(value) OVER (ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                 / sum(value) OVER () END AS cumulative_pct
FROM t"""


def channel_share_with_others(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue share of the top 8 channels plus an Others row."""
    return ranking.share_with_others(_lines(spark, tables_dir), "channel", revenue(), 8)


CHANNEL_SHARE_WITH_OTHERS_SQL = share_with_others_sql("channel")


def nationality_share_with_others(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue share of the top 8 nationality groups plus an Others row."""
    return ranking.share_with_others(_lines(spark, tables_dir), "nationality_group", revenue(), 8)


NATIONALITY_SHARE_WITH_OTHERS_SQL = share_with_others_sql("nationality_group")


def payment_method_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue share of the top 8 payment methods plus an Others row."""
    return ranking.share_with_others(_lines(spark, tables_dir), "payment_method", revenue(), 8)


PAYMENT_METHOD_SHARE_SQL = share_with_others_sql("payment_method")


def executive_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five departments, categories and cities by revenue, in one result.

    One scan unpivots the three dimensions and sums per (dimension, key);
    the top five per dimension come from a window over those sums.
    """
    return ranking.digest(_lines(spark, tables_dir), ["department", "category", "city"], revenue(), 5)


EXECUTIVE_DIGEST_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{d}' AS dimension, rank, CAST({d} AS VARCHAR) AS key, value FROM ({top_n_sql(d, 5)})"""
    for d in ["department", "category", "city"])


# --- Filtered panels --------------------------------------------------------

def filtered_department_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue by department for two selected cities: filter, then rank the top 15."""
    selected = apply_filters(_lines(spark, tables_dir), {"city": ["Marsa Nahr", "Wadi Sahil"]})
    return ranking.top_groups(selected, "department", revenue(), 15)


FILTERED_DEPARTMENT_RANKING_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY value DESC, department ASC NULLS LAST) AS INTEGER) AS rank, department, value
FROM (SELECT department, CAST(coalesce(sum({REVENUE}), 0) AS DOUBLE) AS value FROM order_lines
      WHERE city IN ('Marsa Nahr', 'Wadi Sahil') GROUP BY department)
ORDER BY value DESC, department ASC NULLS LAST LIMIT 15"""


def weekday_hour_matrix_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekday x hour matrix of every city, as the city facet would show it."""
    lines = tables.order_lines(spark, tables_dir).where(F.col("city").isNotNull())
    return matrices.daypart_matrix(lines, "order_datetime", revenue(), by=("city",))


WEEKDAY_HOUR_MATRIX_BY_CITY_SQL = f"""
WITH d AS (SELECT city, CAST(isodow(order_datetime) - 1 AS INTEGER) AS d, CAST(hour(order_datetime) AS INTEGER) AS h,
                  {REVENUE} AS v FROM order_lines WHERE city IS NOT NULL AND order_datetime IS NOT NULL),
cells AS (SELECT city, d, h, coalesce(sum(v), 0) AS v FROM d GROUP BY ALL),
days AS (SELECT DISTINCT city, d FROM d), hours AS (SELECT DISTINCT city, h FROM d)
SELECT hours.city, CAST(i AS INTEGER) AS day_index, dayname(DATE '2024-01-01' + CAST(i AS INTEGER)) AS day_of_week,
       hours.h AS hour_of_day, CAST(CASE WHEN days.d IS NOT NULL THEN coalesce(cells.v, 0) END AS DOUBLE) AS value
FROM hours CROSS JOIN range(7) t(i) LEFT JOIN days ON days.city = hours.city AND days.d = i
LEFT JOIN cells ON cells.city = hours.city AND cells.d = i AND cells.h = hours.h"""


def sku_tail_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalog product with its sales, rank and segment: core products earn the first 80% of revenue."""
    return ranking.catalog_segments(tables.order_lines(spark, tables_dir), tables.sku_catalog(spark, tables_dir))


SKU_TAIL_REVIEW_SQL = f"""
WITH s AS (SELECT sku_id, round(coalesce(sum({REVENUE}), 0), 2) AS revenue, coalesce(sum(quantity), 0) AS units,
                  max(order_datetime) AS last_sold_at FROM order_lines GROUP BY 1),
c AS (SELECT c.sku_id, coalesce(s.revenue, 0) AS revenue, coalesce(s.units, 0) AS units, s.last_sold_at,
             s.sku_id IS NOT NULL AS sold FROM sku_catalog c LEFT JOIN s USING (sku_id)),
r AS (SELECT *, row_number() OVER w AS rank, sum(revenue) OVER (w ROWS UNBOUNDED PRECEDING) AS upto,
             sum(revenue) OVER () AS total FROM c WINDOW w AS (ORDER BY revenue DESC, sku_id))
SELECT sku_id, CAST(revenue AS DOUBLE) AS revenue, CAST(units AS BIGINT) AS units, last_sold_at,
       CAST(rank AS INTEGER) AS rank, CASE WHEN total <> 0 THEN 100 * upto / total END AS cumulative_pct,
       CASE WHEN NOT sold THEN 'unsold' WHEN rank = 1 OR upto - revenue < 0.8 * total THEN 'core' ELSE 'tail' END AS segment
FROM r"""
