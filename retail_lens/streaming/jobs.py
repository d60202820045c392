"""Structured Streaming jobs over arriving sales lines.

The landing folder is read as a file stream: every run picks up the files
that are new, and files never change.  Each job keeps its state and
progress in a checkpoint folder; a restarted job resumes from it.

Sinks are idempotent.  Totals are upserted into a table by window or month.
Appended rows go to a folder named after the micro-batch with overwrite, so a
batch replayed after a failure replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retail_lens.functions.columns import hour_start, month_key, revenue, wall_clock_instant
from retail_lens.sources import storage


def batch_folder_sink(folder: str, partition_by: list[str] | tuple[str, ...] = ()):
    """foreachBatch function writing each micro-batch to ``folder/batch_id=N``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{folder}/batch_id={batch_id}")
    return write


def read_batches(spark: SparkSession, folder: str, schema: str | StructType) -> DataFrame:
    """All micro-batches written so far, with the columns of ``schema``."""
    if not any(n.startswith("batch_id=") for n in storage.list_names(spark, folder)):
        return spark.createDataFrame([], schema)
    return spark.read.option("basePath", folder).parquet(f"{folder}/batch_id=*").drop("batch_id")


def upsert_sink(folder: str, keys: list[str]):
    """foreachBatch function that keeps one current row per key in the table at ``folder``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        storage.upsert(batch.sparkSession, folder, batch, keys)
    return write


def read_upserted(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    table = storage.read_current(spark, folder)
    return spark.createDataFrame([], schema) if table is None else table


def run_available(query_builder, checkpoint: str):
    """Start a query, process everything available, stop (a run that can be restarted)."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


# --- hourly revenue ----------------------------------------------------------

def hourly_revenue_stream(stream: DataFrame) -> DataFrame:
    """Per one-hour window of purchase time: lines and revenue, late lines included."""
    return (stream.where(F.col("order_datetime").isNotNull())
            .groupBy(F.window("order_datetime", "1 hour").alias("w"))
            .agg(F.count("*").alias("lines"), F.coalesce(F.sum(revenue()), F.lit(0.0)).alias("revenue"))
            .select(F.col("w.start").alias("window_start"), "lines", "revenue"))


def start_hourly_revenue(stream: DataFrame, sink: str, checkpoint: str):
    builder = hourly_revenue_stream(stream).writeStream.outputMode("update").foreachBatch(
        upsert_sink(sink, ["window_start"]))
    return run_available(builder, checkpoint)


def read_hourly_revenue(spark: SparkSession, sink: str) -> DataFrame:
    return read_upserted(spark, sink, "window_start timestamp_ntz, lines bigint, revenue double")


# --- monthly KPIs ------------------------------------------------------------

def monthly_totals_stream(stream: DataFrame) -> DataFrame:
    return (stream.groupBy(month_key("order_datetime").alias("order_month"))
            .agg(F.coalesce(F.sum(revenue()), F.lit(0.0)).alias("revenue"),
                 F.coalesce(F.sum(F.col("quantity").cast("bigint")), F.lit(0)).alias("units"),
                 F.count("*").alias("lines")))


def monthly_customer_stream(stream: DataFrame) -> DataFrame:
    """First appearance of each (month, customer): the state holds the pairs seen so far."""
    return (stream.where(F.col("user_id").isNotNull())
            .select(month_key("order_datetime").alias("order_month"), "user_id")
            .dropDuplicates(["order_month", "user_id"]))


def start_monthly_kpis(stream: DataFrame, sink: str, checkpoint: str) -> None:
    run_available(monthly_totals_stream(stream).writeStream.outputMode("update")
                  .foreachBatch(upsert_sink(f"{sink}/totals", ["order_month"])), f"{checkpoint}/totals")
    run_available(monthly_customer_stream(stream).writeStream.outputMode("append")
                  .foreachBatch(batch_folder_sink(f"{sink}/customers")), f"{checkpoint}/customers")


def read_monthly_kpis(spark: SparkSession, sink: str) -> DataFrame:
    totals = read_upserted(spark, f"{sink}/totals", "order_month string, revenue double, units bigint, lines bigint")
    pairs = read_batches(spark, f"{sink}/customers", "order_month string, user_id string")
    customers = pairs.groupBy("order_month").agg(F.count("*").alias("customers"))
    joined = totals.join(customers, totals["order_month"].eqNullSafe(customers["order_month"]), "left")
    return joined.select(totals["order_month"], F.col("revenue").cast("double"), F.col("units").cast("bigint"),
                         F.col("lines").cast("bigint"),
                         F.coalesce(customers["customers"], F.lit(0)).cast("bigint").alias("customers"))


# --- first deliveries --------------------------------------------------------

DEDUPED_SCHEMA = "order_id string, line_no int, ingested_at timestamp_ntz, sku_id string, line_value_aed double"


def first_sightings(rows: DataFrame, keys: list[str], first: dict[str, Column]) -> DataFrame:
    """Each key once, in the micro-batch that first holds it, with the ``first`` aggregates over that batch.

    The state keeps the times of the first and the latest micro-batch per key.  They are equal only
    while the key is new, whatever the order in which files arrive.
    """
    now = F.current_timestamp()  # one value per micro-batch, the same when a batch is replayed
    return (rows.withColumn("seen", now).groupBy(*keys)
            .agg(*[c.alias(name) for name, c in first.items()], F.min("seen").alias("since"), F.max("seen").alias("latest"))
            .where("since = latest").drop("since", "latest"))


def first_delivery_stream(stream: DataFrame) -> DataFrame:
    """Each order line once, as first delivered.

    Rows equal in key and ``ingested_at`` are identical, so ``min`` over a struct led by
    ``ingested_at`` is the earliest delivery of a micro-batch.
    """
    first = F.min(F.struct("ingested_at", "sku_id", "line_value_aed"))
    return (first_sightings(stream, ["order_id", "line_no"], {"f": first})
            .select("order_id", "line_no", "f.ingested_at", "f.sku_id", "f.line_value_aed"))


def start_dedupe(stream: DataFrame, sink: str, checkpoint: str):
    builder = first_delivery_stream(stream).writeStream.outputMode("update").foreachBatch(batch_folder_sink(sink))
    return run_available(builder, checkpoint)


def read_batch_rows(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    return read_batches(spark, sink, schema)


NEW_CUSTOMER_SCHEMA = ("user_id string, first_ingested_at timestamp_ntz, first_order_id string, "
                       "first_order_at timestamp_ntz")


def new_customer_stream(stream: DataFrame) -> DataFrame:
    """Each customer once, when first seen.

    ``min`` over a struct led by ``ingested_at`` picks the earliest load, then the smallest order id,
    and separately the smallest non-NULL purchase time among the rows of that load.
    """
    first_order = F.min(F.struct("ingested_at", "order_id"))
    first_at = F.min(F.struct("ingested_at", F.col("order_datetime").isNull().alias("missing"), "order_datetime"))
    return (first_sightings(stream.where(F.col("user_id").isNotNull()), ["user_id"], {"a": first_order, "b": first_at})
            .select("user_id", F.col("a.ingested_at").alias("first_ingested_at"),
                    F.col("a.order_id").alias("first_order_id"), F.col("b.order_datetime").alias("first_order_at")))


def start_new_customers(stream: DataFrame, sink: str, checkpoint: str):
    builder = new_customer_stream(stream).writeStream.outputMode("update").foreachBatch(batch_folder_sink(sink))
    return run_available(builder, checkpoint)


# --- watermarked hourly revenue ----------------------------------------------

def watermarked_hourly_stream(stream: DataFrame, delay: str = "2 days") -> DataFrame:
    """Hourly revenue that finalises a window once purchase time passes it by ``delay``.

    Lines older than the watermark when they arrive are dropped, so state
    stays bounded; each window is emitted once, in append mode.
    """
    # Watermarks need an instant: the wall-clock purchase time is read as UTC,
    # independent of the session time zone, and converted back for the output.
    # Windows of the instant line up with wall-clock hours, so the output hour
    # is taken from the purchase time itself (a zone-free grouping key that
    # the window determines).
    return (stream.where(F.col("order_datetime").isNotNull())
            .withColumn("event_time", wall_clock_instant("order_datetime"))
            .withWatermark("event_time", delay)
            .groupBy(F.window("event_time", "1 hour").alias("w"), hour_start("order_datetime").alias("window_start"))
            .agg(F.count("*").alias("lines"), F.coalesce(F.sum(revenue()), F.lit(0.0)).alias("revenue"))
            .select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                    "lines", "revenue"))


def start_watermarked_hourly(stream: DataFrame, sink: str, checkpoint: str):
    builder = watermarked_hourly_stream(stream).writeStream.outputMode("append").foreachBatch(
        batch_folder_sink(sink))
    return run_available(builder, checkpoint)
