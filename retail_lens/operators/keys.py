"""Tell rows with certain keys from all others without shuffling them.

Most lines are delivered once and never corrected, so a job that must bring the deliveries of a line
together needs to move few lines.  Which ones is told by a bitmap over hashes of their keys: it has a
bounded size and misses no key.  The few other rows that it lets through by chance do no harm, as
callers treat them like the rest, only with more effort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the bitmap.  It is broadcast as at most 2 million pairs of numbers.
BITS = 1 << 27


def key_hash(keys: list[str], like: DataFrame | None = None) -> Column:
    """A 64-bit hash of ``keys``, with the types that they have in ``like``: hashes depend on the type."""
    return F.xxhash64(*[F.col(k).cast(like.schema[k].dataType) if like is not None else F.col(k) for k in keys])


def repeated_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``(hash)`` of the keys that more than one row has."""
    return rows.groupBy(key_hash(keys).alias("hash")).agg(F.count("*").alias("n")).where("n > 1").select("hash")


def split_by_keys(rows: DataFrame, keys: list[str], hashes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those whose key may be among ``hashes``, and those whose key is not."""
    def bit(value: Column) -> Column:
        return value.bitwiseAND(BITS - 1)

    def mask(value: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("bigint"), value.bitwiseAND(63).cast("int"))

    cells = F.broadcast(hashes.groupBy(F.shiftright(bit(F.col("hash")), 6).alias("__cell"))
                        .agg(F.bit_or(mask(F.col("hash"))).alias("__set")))
    own = key_hash(keys)
    hit = (F.shiftright(bit(own), 6) == F.col("__cell")) & (F.col("__set").bitwiseAND(mask(own)) != 0)
    return rows.join(cells, hit, "left_semi"), rows.join(cells, hit, "left_anti")
