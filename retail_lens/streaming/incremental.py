"""Exactly-once loading of arriving sales lines by a stream.

Lines arrive as files in a landing folder, kept apart by calendar day of ``ingested_at``; files never
change, and late lines of a day come as further files.  Each run streams the files that are new since the
last one into the lines table, some days at a time.  Spark's checkpoint keeps the progress.  A micro-batch
writes a folder of its own and replaces it when it is repeated after a stop, so nothing is lost or doubled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from retail_lens.functions.columns import month_key
from retail_lens.streaming.jobs import batch_folder_sink, read_batches, run_available

DAY = "ingest_day"


def land_lines(lines: DataFrame, landing: str, since: dt.date | None = None, until: dt.date | None = None,
               time: str = "ingested_at") -> None:
    """Add the lines that arrived, by their column ``time``, from ``since`` on and before ``until`` to the landing folder.

    A day becomes one file, or several if it is large.
    """
    rows = lines.withColumn(DAY, F.to_date(time))
    if since:
        rows = rows.where(F.col(DAY) >= F.lit(since))
    if until:
        rows = rows.where(F.col(DAY) < F.lit(until))
    rows.hint("rebalance", F.col(DAY)).write.mode("append").partitionBy(DAY).parquet(landing)


def landed_stream(spark: SparkSession, landing: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """The landed lines as a stream, oldest files first; ``schema`` is that of the lines."""
    reader = spark.readStream.schema(StructType([*schema.fields, StructField(DAY, DateType())]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing).drop(DAY)


def load_landed_lines(spark: SparkSession, landing: str, target: str, schema: StructType, days_per_batch: int = 1) -> DataFrame:
    """Load what has landed since the last run into the lines table at ``target``, and return the table.

    The table is partitioned by month of purchase.  A backlog is worked off ``days_per_batch`` files at a time.
    """
    lines = landed_stream(spark, landing, schema, days_per_batch).withColumn("purchase_month", month_key("order_datetime"))
    sink = batch_folder_sink(f"{target}/lines", partition_by=["purchase_month"])
    run_available(lines.writeStream.foreachBatch(sink), f"{target}/checkpoint")
    return read_batches(spark, f"{target}/lines", schema).select(*schema.names)
