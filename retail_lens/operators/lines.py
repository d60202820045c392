"""Sales-line maintenance: de-duplication and corrections.

The line key is ``(order_id, line_no)``; a key has a handful of rows, so one
sort per key ranks and counts its deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_lens.operators.keys import key_hash, repeated_keys, split_by_keys

LINE_KEY = ["order_id", "line_no"]
CORRECTED_FIELDS = ["returned", "return_reason", "return_value_aed", "line_value_aed"]


def dedupe_lines(lines: DataFrame, keep: str = "latest", with_copies: bool = True) -> DataFrame:
    """One row per ``(order_id, line_no)``: the latest (or earliest) ``ingested_at``.

    Rows equal in key and ``ingested_at`` are identical copies, so the
    choice is unique.  ``copies`` counts the source rows of the key.
    Only lines that may have several deliveries are shuffled.
    """
    several, single = split_by_keys(lines, LINE_KEY, repeated_keys(lines, LINE_KEY))
    if with_copies:
        single = single.withColumn("copies", F.lit(1).cast("bigint"))
    return single.unionByName(choose_delivery(several, keep, with_copies))


def choose_delivery(lines: DataFrame, keep: str = "latest", with_copies: bool = False) -> DataFrame:
    """``dedupe_lines`` for lines most of which have several deliveries: all of them are shuffled."""
    copies = Window.partitionBy(*LINE_KEY)
    order = F.desc("ingested_at") if keep == "latest" else F.asc("ingested_at")
    ranked = lines.withColumn("__rank", F.row_number().over(copies.orderBy(order)))
    if with_copies:
        ranked = ranked.withColumn("copies", F.count("*").over(copies))
    return ranked.where("__rank = 1").drop("__rank")


def winning_corrections(corrections: DataFrame) -> DataFrame:
    """Per line key, the correction with the latest ``corrected_at`` (ties: larger id)."""
    row = F.struct(*[F.col(c) for c in corrections.columns if c not in LINE_KEY])
    order = F.struct(F.col("corrected_at"), F.col("correction_id"))
    win = corrections.groupBy(*LINE_KEY).agg(F.max_by(row, order).alias("w"))
    return win.select(*LINE_KEY, *[F.col(f"w.{c}").alias(c) for c in corrections.columns if c not in LINE_KEY])


def apply_corrections(base: DataFrame, corrections: DataFrame) -> DataFrame:
    """Lines with the winning correction's non-NULL fields applied.

    Adds ``last_correction_id`` (NULL for uncorrected lines).  Corrections
    that match no line change nothing.  Applying the same corrections to
    the same base again gives the same rows.
    """
    win = winning_corrections(corrections).select(
        *LINE_KEY, F.col("correction_id").alias("last_correction_id"),
        *[F.col(c).alias(f"c_{c}") for c in CORRECTED_FIELDS])
    joined = base.join(win, LINE_KEY, "left")
    cols = []
    for c in base.columns:
        if c in CORRECTED_FIELDS:
            cols.append(F.coalesce(F.col(f"c_{c}"), F.col(c)).cast(base.schema[c].dataType).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols, F.col("last_correction_id").cast("bigint"))


def corrected_keys(corrections: DataFrame, lines: DataFrame) -> DataFrame:
    """``(hash)`` of the keys that ``corrections`` name, as ``split_by_keys`` takes them for ``lines``."""
    return corrections.select(key_hash(LINE_KEY, like=lines).alias("hash"))


def unmatched_corrections(base: DataFrame, corrections: DataFrame) -> DataFrame:
    """Corrections whose line key is not in ``base``."""
    named, _ = split_by_keys(base.select(*LINE_KEY), LINE_KEY, corrected_keys(corrections, base))
    return corrections.join(named, LINE_KEY, "left_anti")
