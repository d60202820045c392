"""Orders and customers derived from sales lines.

Orders and customers grow with the data, so nothing here is broadcast by
assumption: joins on customer are shuffle joins that adaptive execution may
turn into broadcasts from measured sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_lens.functions.columns import col, month_key
from retail_lens.session import ensure_checkpoint_dir


def order_rollup(df: DataFrame, order_id: str = "order_id", customer: str | None = "user_id",
                 timestamp: str | None = "order_datetime", measure: str | Column = "line_value_aed",
                 quantity: str | None = "quantity") -> DataFrame:
    """Lines rolled up per (order, month, customer), as the dashboard groups orders.

    An order spanning two months or two customers gives two rows.  Lines
    with a NULL order or customer are dropped; an undated line has a NULL
    month, which is kept as a group.
    """
    lines = df.where(F.col(order_id).isNotNull())
    keys = [F.col(order_id).alias("order_id")]
    if timestamp is not None:
        keys.append(month_key(timestamp).alias("order_month"))
    if customer is not None:
        lines = lines.where(F.col(customer).isNotNull())
        keys.append(F.col(customer).alias("user_id"))
    aggs = [F.coalesce(F.sum(col(measure)), F.lit(0.0)).cast("double").alias("order_revenue")]
    if quantity is not None:
        aggs.append(F.coalesce(F.sum(F.col(quantity).cast("bigint")), F.lit(0)).cast("bigint").alias("order_units"))
    return lines.groupBy(*keys).agg(*aggs)


def first_purchase_flags(orders: DataFrame) -> DataFrame:
    """Add each customer's first month and ``is_new`` to an order roll-up.

    ``first_month`` is the smallest non-NULL month of the customer; every
    order in that month is new (NULL month equals a NULL first month).  First
    months are checkpointed before they are joined back: adaptive execution
    splits a customer with very many orders only if no aggregate stands
    between shuffle and join.
    """
    ensure_checkpoint_dir(orders.sparkSession)
    firsts = orders.groupBy("user_id").agg(F.min("order_month").alias("first_month")).checkpoint()
    flagged = orders.join(firsts, "user_id", "left")
    return flagged.select(
        "order_id", "order_month", "user_id", "order_revenue", "order_units", "first_month",
        F.col("order_month").eqNullSafe(F.col("first_month")).cast("int").alias("is_new"))


def new_customer_share(flags: DataFrame) -> DataFrame:
    """Per month: mean of ``is_new`` (a share of orders, not customers) and orders."""
    return flags.groupBy("order_month").agg(
        F.avg("is_new").cast("double").alias("new_customer_share"),
        F.count("*").cast("bigint").alias("orders"))


def histogram(values: DataFrame, column: str, bins: int = 30) -> DataFrame:
    """Counts of non-NULL values in ``bins`` equal-width bins over [min, max].

    The last bin is closed so the maximum falls in it; empty bins appear with
    count 0.  Constant input gives one bin ``[lo, lo]``; no values give no
    rows.  Min, max and count are one scalar subquery of the same plan, so
    the input is never collected and no row is joined to a statistics row.
    """
    x = F.col(column).cast("double")
    present = values.select(x.alias("x")).where(F.col("x").isNotNull())
    stats = present.agg(F.struct(F.min("x").alias("lo"), F.max("x").alias("hi"),
                                 F.count("*").alias("n")).alias("s")).scalar()
    lo, hi, n = stats.getField("lo"), stats.getField("hi"), stats.getField("n")
    width = (hi - lo) / bins
    binned = present.select(
        F.when(hi > lo, F.least(F.floor((F.col("x") - lo) * bins / (hi - lo)), F.lit(bins - 1)))
        .otherwise(F.lit(0)).cast("int").alias("bin"))
    counts = binned.groupBy("bin").agg(F.count("*").alias("count"))
    spark = values.sparkSession
    spine = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    spine = spine.where((F.col("bin") == 0) | (hi > lo)).where(n > 0)
    return (spine.join(counts, "bin", "left")
            .select("bin",
                    F.when(hi > lo, lo + F.col("bin") * width).otherwise(lo).cast("double").alias("lower"),
                    F.when(hi > lo, lo + (F.col("bin") + 1) * width).otherwise(lo).cast("double").alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def true_order_kpis(df: DataFrame, order_id: str = "order_id", measure: str | Column = "line_value_aed",
                    quantity: str = "quantity") -> DataFrame:
    """Per-order means over all orders, anonymous ones included."""
    totals = df.agg(
        F.count_distinct(F.col(order_id)).cast("bigint").alias("orders"),
        F.coalesce(F.sum(col(measure)), F.lit(0.0)).cast("double").alias("total_revenue"),
        F.sum(F.col(quantity).cast("bigint")).cast("bigint").alias("total_units"))
    return totals.select(
        "orders", "total_revenue", "total_units",
        F.when(F.col("orders") > 0, F.col("total_revenue") / F.col("orders")).cast("double").alias("avg_order_value"),
        F.when(F.col("orders") > 0, F.col("total_units") / F.col("orders")).cast("double").alias("avg_units_per_order"))


def basket_size_distribution(df: DataFrame, order_id: str = "order_id", line_no: str = "line_no") -> DataFrame:
    """How many orders have 1, 2, 3... distinct lines (repeats count once)."""
    sizes = (df.select(order_id, line_no).distinct()
             .groupBy(order_id).agg(F.count("*").alias("n")))
    return (sizes.groupBy(F.col("n").cast("bigint").alias("lines_per_order"))
            .agg(F.count("*").cast("bigint").alias("orders")))


def customer_order_frequency(df: DataFrame, customer: str = "user_id", order_id: str = "order_id") -> DataFrame:
    """How many customers placed 1, 2, 3... distinct orders."""
    per_customer = (df.where(F.col(customer).isNotNull())
                    .select(customer, order_id).distinct()
                    .groupBy(customer).agg(F.count(order_id).alias("n")))
    return (per_customer.groupBy(F.col("n").cast("bigint").alias("orders_per_customer"))
            .agg(F.count("*").cast("bigint").alias("customers")))


def customer_value_summary(df: DataFrame, customer: str = "user_id", order_id: str = "order_id",
                           timestamp: str = "order_datetime",
                           measure: str | Column = "line_value_aed") -> DataFrame:
    """Per customer: distinct orders, lines, revenue, first and last purchase time."""
    return (df.where(F.col(customer).isNotNull())
            .groupBy(F.col(customer).alias("user_id"))
            .agg(F.count_distinct(order_id).cast("bigint").alias("orders"),
                 F.count("*").cast("bigint").alias("lines"),
                 F.coalesce(F.sum(col(measure)), F.lit(0.0)).cast("double").alias("revenue"),
                 F.min(timestamp).alias("first_order_at"),
                 F.max(timestamp).alias("last_order_at")))


def monthly_cohort_retention(df: DataFrame, customer: str = "user_id",
                             timestamp: str = "order_datetime") -> DataFrame:
    """Active customers per (first-purchase month, month).

    Lines are first reduced to distinct (customer, month) pairs, so the join
    with each customer's cohort month moves one row per active month.
    """
    active = (df.where(F.col(customer).isNotNull() & F.col(timestamp).isNotNull())
              .select(F.col(customer).alias("user_id"), month_key(timestamp).alias("order_month"))
              .distinct())
    cohorts = active.groupBy("user_id").agg(F.min("order_month").alias("cohort_month"))
    joined = active.join(cohorts, "user_id")
    since = F.months_between(F.to_date(F.concat(F.col("order_month"), F.lit("-01"))),
                             F.to_date(F.concat(F.col("cohort_month"), F.lit("-01")))).cast("int")
    return (joined.groupBy("cohort_month", "order_month")
            .agg(F.count("*").cast("bigint").alias("customers"))
            .select("cohort_month", "order_month", since.alias("months_since"), "customers"))
