"""Intermediate tables of a run, kept in the shared folder so that they outlive any executor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_lens.session import ensure_checkpoint_dir, new_run_dir

#: Tables of at most this many narrow rows (ids and a few numbers, some tens of MB) are broadcast.
BROADCAST_ROWS = 1_000_000

#: Most frequent keys of a join whose rows are kept out of its shuffle.
FREQUENT_KEYS = 1000


class WorkTables:
    """Writes the tables of one run into a fresh folder below ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, job: str):
        ensure_checkpoint_dir(spark)
        self.spark, self.folder = spark, new_run_dir(spark, job)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` and return it read back, which cuts its lineage."""
        df.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.folder}/{name}")


def broadcast_if_small(df: DataFrame, counted: DataFrame | None = None) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``BROADCAST_ROWS`` rows; else left to a shuffled join.

    For rows that hold lists, ``counted`` is the table of what the lists hold.
    """
    return F.broadcast(df) if (df if counted is None else counted).count() <= BROADCAST_ROWS else df


def join_with_frequent(left: DataFrame, right: DataFrame, key: str, rows: str) -> DataFrame:
    """``left`` joined with ``right`` on ``key``, of which a few values may hold most rows of ``left``.

    ``right`` has one row per key, with its number of ``rows`` in ``left``.  Its ``FREQUENT_KEYS`` most
    frequent keys are broadcast, so no key that is shuffled holds more than a thousandth of all rows.
    """
    frequent = right.orderBy(F.desc(rows), key).limit(FREQUENT_KEYS)
    others = left.join(F.broadcast(frequent.select(key)), key, "left_anti")
    return left.join(F.broadcast(frequent), key).unionByName(others.join(right, key))
