"""Check refunds against their sales while both are still arriving.

Sales and refunds are joined as two streams.  A watermark on each and the bound on the time between them
let Spark forget sales that no further refund can reach, so the state holds about a month of sales.
All refunds are also kept as they come: those without a match are the ones without a recent sale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_lens.functions.columns import wall_clock_instant
from retail_lens.streaming.jobs import batch_folder_sink, read_batches, run_available

_REFUNDS = "correction_id bigint, order_id string, line_no int, return_value_aed double"
_MATCHES = "correction_id bigint, sale_ingested_at timestamp_ntz, sale_value_aed double"


def _number(name: str):
    return F.when(~F.isnan(name), F.col(name))


def refund_matches(refunds: DataFrame, sales: DataFrame, hours: int = 720, delay: str = "1 day") -> DataFrame:
    """Each refund with every delivery of its sale in the ``hours`` before it.

    Rows may arrive up to ``delay`` behind later ones of their own stream; either stream may run ahead of the other.
    """
    refunded = refunds.select("correction_id", "order_id", "line_no", wall_clock_instant("corrected_at").alias("refunded_at"))
    sold = sales.select(F.col("order_id").alias("sale_order"), F.col("line_no").alias("sale_line"),
                        wall_clock_instant("ingested_at").alias("sold_at"), F.col("ingested_at").alias("sale_ingested_at"),
                        _number("line_value_aed").alias("sale_value_aed"))
    return (refunded.withWatermark("refunded_at", delay).join(
        sold.withWatermark("sold_at", delay),
        F.expr(f"order_id = sale_order AND line_no = sale_line AND sold_at <= refunded_at "
               f"AND sold_at >= refunded_at - INTERVAL {hours} HOURS"))
        .select("correction_id", "sale_ingested_at", "sale_value_aed"))


def start_refund_check(corrections: DataFrame, sales: DataFrame, sink: str, checkpoint: str) -> None:
    """Add the refunds that have arrived since the last run, and their matches, to the tables below ``sink``."""
    refunds = corrections.where("action = 'return'")
    kept = refunds.select("correction_id", "order_id", "line_no", _number("return_value_aed").alias("return_value_aed"))
    run_available(kept.writeStream.foreachBatch(batch_folder_sink(f"{sink}/refunds")), f"{checkpoint}/refunds")
    run_available(refund_matches(refunds, sales).writeStream.foreachBatch(batch_folder_sink(f"{sink}/matches")),
                  f"{checkpoint}/matches")


def read_checked_refunds(spark: SparkSession, sink: str) -> DataFrame:
    """One row per refund, however often it was delivered, with its latest sale.

    ``status`` is ``no_recent_sale``, ``unknown`` (a value is missing), ``too_high`` or ``ok``.
    """
    refunds = read_batches(spark, f"{sink}/refunds", _REFUNDS).dropDuplicates(["correction_id"])
    latest = (read_batches(spark, f"{sink}/matches", _MATCHES).groupBy("correction_id")
              .agg(F.max(F.struct("sale_ingested_at", "sale_value_aed")).alias("sale")))
    status = (F.when(F.col("sale").isNull(), "no_recent_sale")
              .when(F.col("return_value_aed").isNull() | F.col("sale.sale_value_aed").isNull(), "unknown")
              .when(F.col("return_value_aed") > F.col("sale.sale_value_aed"), "too_high").otherwise("ok"))
    return refunds.join(latest, "correction_id", "left").select(
        "correction_id", "order_id", "line_no", "sale.sale_ingested_at", "sale.sale_value_aed", status.alias("status"))
