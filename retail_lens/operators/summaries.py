"""Small summaries that stand for many sales lines: distinct-customer sketches and a value-weighted sample."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_lens.functions.columns import month_key

#: Size of a sketch as a power of two: 16,384 registers give a standard error of 0.8%.
SKETCH_BITS = 14


def monthly_customer_sketches(lines: DataFrame) -> DataFrame:
    """``(month, sketch)``: a mergeable distinct count of each month's customers."""
    known = lines.dropna(subset=["user_id", "order_datetime"])
    return known.groupBy(month_key().alias("month")).agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("sketch"))


def customers_in_ranges(sketches: DataFrame) -> DataFrame:
    """Estimated distinct customers for every range between two of the months, from their sketches alone.

    Each sketch is merged into the ranges that it lies in; there are as many ranges as pairs of months.
    """
    months = sketches.agg(F.array_sort(F.collect_set("month"))).scalar()
    inside = (sketches.withColumn("from_month", F.explode(months)).where("from_month <= month")
              .withColumn("to_month", F.explode(months)).where("month <= to_month"))
    return inside.groupBy("from_month", "to_month").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers"))


def value_sample(lines: DataFrame, value: str, key: list[str], size: int) -> DataFrame:
    """``size`` different lines, drawn with chances in proportion to their value, and what each ``represents``.

    Every line gets a fixed random number from its key; its value divided by that number is its priority.
    The highest priorities are drawn, and the next one is the threshold: lines worth more are all drawn,
    and each other drawn line stands for the threshold.  Samples of parts can be merged by the same rule.
    Lines without a positive value are never drawn.
    """
    chance = (F.shiftrightunsigned(F.xxhash64(*key), 11) + 1) / F.lit(2.0**53)
    ranked = lines.where(F.col(value) > 0).withColumn("priority", F.col(value) / chance)
    order = [F.desc("priority"), *key]
    top = ranked.orderBy(*order).limit(size + 1)
    full = top.agg(F.when(F.count("*") > size, F.min("priority"))).scalar()
    return top.orderBy(*order).limit(size).drop("priority").withColumn(
        "represents", F.greatest(F.col(value), F.coalesce(full, F.lit(0.0))))
