"""Exact and approximate quantiles without sorting everything in one task.

``nearest_rank_quantiles`` finds the value at 1-based position
``ceil(p * n)`` of the ascending order exactly:

1. values are reduced to distinct ``(value, count)`` pairs (a partial
   aggregate, so a value shared by a third of the rows is one row per task);
2. the distinct values are range-partitioned and sorted within partitions,
   then checkpointed to the shared folder so partition ids are stable;
3. per-partition totals (one row per partition) give each partition's
   starting position, and a running sum inside each partition gives every
   value its position interval ``[lo, hi]``;
4. each target position is looked up by filtering the intervals that
   contain it.

No step holds more than one range partition of distinct values in a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_lens.session import ensure_checkpoint_dir


def nearest_rank_quantiles(values: DataFrame, column: str, probabilities: list[float],
                           label: str = "p", partitions: int | None = None) -> DataFrame:
    """Rows ``(label, column)``: for each probability the value at position ceil(p * n)."""
    spark = values.sparkSession
    ensure_checkpoint_dir(spark)
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    present = values.select(F.col(column).alias("v")).where(F.col("v").isNotNull())
    counts = present.groupBy("v").agg(F.count("*").alias("c"))
    ranged = counts.repartitionByRange(partitions, "v").sortWithinPartitions("v").checkpoint()
    tagged = ranged.withColumn("pid", F.spark_partition_id())
    totals = tagged.groupBy("pid").agg(F.sum("c").alias("pc"))
    before = Window.orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("pid", F.coalesce(F.sum("pc").over(before), F.lit(0)).alias("offset"))
    n = totals.agg(F.sum("pc")).scalar()
    inside = Window.partitionBy("pid").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    positioned = (tagged.withColumn("run", F.sum("c").over(inside))
                  .join(F.broadcast(offsets), "pid")
                  .select("v", (F.col("offset") + F.col("run")).alias("hi"), "c"))
    positioned = positioned.withColumn("lo", F.col("hi") - F.col("c") + 1).withColumn("n", n)
    targets = F.array(*[F.struct(F.lit(float(p)).alias("p"), F.ceil(F.lit(float(p)) * F.col("n")).alias("pos"))
                        for p in probabilities])
    hits = F.filter(targets, lambda t: (t["pos"] >= F.col("lo")) & (t["pos"] <= F.col("hi")))
    return (positioned.select(F.explode(hits).alias("t"), "v")
            .select(F.col("t.p").alias(label), F.col("v").cast("double").alias(column)))


def deciles(values: DataFrame, column: str) -> DataFrame:
    """Exact nearest-rank deciles 1..9: ``(decile, column)``."""
    q = nearest_rank_quantiles(values, column, [d / 10 for d in range(1, 10)], label="p")
    return q.select(F.round(F.col("p") * 10).cast("int").alias("decile"), column)


def approx_quantiles(values: DataFrame, column: str, probabilities: list[float],
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles from a mergeable quantile summary (rank error <= n / accuracy)."""
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    summary = values.agg(F.percentile_approx(F.col(column).cast("double"), probs, accuracy).alias("q"))
    return summary.select(F.posexplode("q").alias("i", column)).select(
        F.element_at(probs, F.col("i") + 1).alias("p"), F.col(column).cast("double").alias(column))
