"""Two-key revenue matrices in long form ``(row, col, value)``.

A matrix covers every observed row key times every observed column key, with 0 for empty cells.  Lines
are summed once per pair of keys; the grid is spanned from the keys of those sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_lens.functions.columns import WEEKDAYS, col, hour_of_day, weekday_index
from retail_lens.session import ensure_checkpoint_dir


def pivot_matrix(df: DataFrame, row: str, column: str, measure: str | Column) -> DataFrame:
    """Sum over observed rows x observed columns, 0 for empty cells.

    Lines with either key NULL are dropped first.  The sums are checkpointed, so the lines are read once
    although the grid needs the sums three times.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cells = (df.where(F.col(row).isNotNull() & F.col(column).isNotNull()).groupBy(row, column)
             .agg(F.coalesce(F.sum(col(measure)), F.lit(0.0)).cast("double").alias("value"))
             .checkpoint())
    columns = cells.agg(F.collect_set(column)).scalar()
    grid = cells.select(row).distinct().select(row, F.explode(columns).alias(column))
    return grid.join(cells, [row, column], "left").select(row, column, F.coalesce("value", F.lit(0.0)).alias("value"))


def hour_matrix(df: DataFrame, row: str, timestamp: str, measure: str | Column) -> DataFrame:
    """``pivot_matrix`` of ``row`` by hour of ``timestamp`` (hours are at most 24)."""
    with_hour = df.where(F.col(timestamp).isNotNull()).withColumn("hour_of_day", hour_of_day(timestamp))
    return pivot_matrix(with_hour, row, "hour_of_day", measure)


def daypart_matrix(df: DataFrame, timestamp: str, measure: str | Column, by: tuple[str, ...] = ()) -> DataFrame:
    """Weekday x observed hour, weekdays forced Monday..Sunday.

    Empty cells of a weekday that has lines are 0; every cell of a weekday
    without lines is NULL.  With ``by``, one such matrix per value of those
    columns, over the hours observed for it.  One aggregation per hour with fourteen
    conditional aggregates, then unpivoted.
    """
    m = col(measure)
    dated = df.where(F.col(timestamp).isNotNull()).select(
        *by, hour_of_day(timestamp).alias("hour_of_day"), weekday_index(timestamp).alias("d"), m.alias("m"))
    aggs = []
    for i in range(7):
        aggs.append(F.sum(F.when(F.col("d") == i, F.col("m"))).alias(f"s{i}"))
        aggs.append(F.count(F.when(F.col("d") == i, F.lit(1))).alias(f"n{i}"))
    per_hour = dated.groupBy(*by, "hour_of_day").agg(*aggs)
    # Whether a weekday has any line at all: a window over the (at most 24) hour rows of a matrix.
    everywhere = Window.partitionBy(*by)
    totals = per_hour.select("*", *[F.sum(f"n{i}").over(everywhere).alias(f"t{i}") for i in range(7)])
    days = F.array(*[
        F.struct(F.lit(i).alias("day_index"), F.lit(name).alias("day_of_week"),
                 F.when(F.col(f"t{i}") > 0, F.coalesce(F.col(f"s{i}"), F.lit(0.0))).alias("value"))
        for i, name in enumerate(WEEKDAYS)])
    return (totals.select(*by, "hour_of_day", F.explode(days).alias("c"))
            .select(*by, F.col("c.day_index").cast("int").alias("day_index"), "c.day_of_week",
                    "hour_of_day", F.col("c.value").cast("double").alias("value")))
