"""Month-level time series: growth against the previous month and rolling sums.

Months are computed as month numbers (``year * 12 + month``) so "previous
calendar month" is an equi-join or a range frame on an integer, and a month
without lines is simply absent rather than shifting a row-based frame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_lens.functions.columns import col, month_key


def month_number(ts: str | Column) -> Column:
    t = col(ts)
    return F.year(t) * 12 + F.month(t) - 1


def month_over_month(df: DataFrame, timestamp: str, measure: str | Column) -> DataFrame:
    """Per observed month: value, previous calendar month's value, growth percent.

    The monthly series is tiny (one row per month), so the previous month is
    found by a range-frame window over month numbers.
    """
    monthly = (df.where(F.col(timestamp).isNotNull())
               .groupBy(month_key(timestamp).alias("order_month"), month_number(timestamp).alias("m"))
               .agg(F.coalesce(F.sum(col(measure)), F.lit(0.0)).alias("value")))
    prev = Window.orderBy("m").rangeBetween(-1, -1)
    prev_value = F.max("value").over(prev)
    return (monthly.withColumn("prev_value", prev_value)
            .select("order_month", F.col("value").cast("double").alias("value"),
                    F.col("prev_value").cast("double").alias("prev_value"),
                    F.when(F.col("prev_value") != 0,
                           (F.col("value") - F.col("prev_value")) * 100.0 / F.col("prev_value"))
                    .cast("double").alias("growth_pct")))


def rolling_months(df: DataFrame, key: str, timestamp: str, measure: str | Column, months: int = 3) -> DataFrame:
    """Per (key, month): the month's value and the sum over it and the ``months - 1`` before.

    A range frame over month numbers, partitioned by key, runs over the
    per-(key, month) sums, never over lines.
    """
    monthly = (df.where(F.col(key).isNotNull() & F.col(timestamp).isNotNull())
               .groupBy(key, month_key(timestamp).alias("month"), month_number(timestamp).alias("m"))
               .agg(F.coalesce(F.sum(col(measure)), F.lit(0.0)).alias("value")))
    frame = Window.partitionBy(key).orderBy("m").rangeBetween(-(months - 1), 0)
    return monthly.select(key, "month", F.col("value").cast("double").alias("value"),
                          F.sum("value").over(frame).cast("double").alias("rolling_value"))
