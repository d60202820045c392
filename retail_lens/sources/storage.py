"""Writing and reading the tables that jobs produce.

Tables are parquet folders.  ``upsert`` implements merge-by-key without a
table format: the new version is the old rows whose key is not updated plus
the updates, written to a fresh version folder; readers take the newest
version that finished (Spark's ``_SUCCESS`` marker).  Rewriting with the same
updates gives the same table, so a retried merge is harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retail_lens.operators.keys import key_hash, split_by_keys


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as parquet and return the table read back from storage."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def list_versions(spark: SparkSession, root: str) -> list[int]:
    """Finished version numbers of a versioned table, ascending."""
    fs, hroot, jvm = _fs_and_path(spark, root)
    if not fs.exists(hroot):
        return []
    found = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if name.startswith("version=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(name.split("=", 1)[1]))
    return sorted(found)


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    versions = list_versions(spark, root)
    if not versions:
        return None
    return spark.read.parquet(f"{root}/version={versions[-1]:08d}")


def upsert(spark: SparkSession, root: str, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Merge ``updates`` into the versioned table at ``root`` by ``keys``.

    Rows of the current version whose key appears in ``updates`` are
    replaced, other rows are kept, new keys are inserted.  Only rows whose
    key may be among the updates are shuffled.  Returns the new version read back.
    """
    current = read_current(spark, root)
    if current is None:
        merged = updates
    else:
        named, others = split_by_keys(current, keys, updates.select(key_hash(keys, like=current).alias("hash")))
        kept = named.join(updates.select(*keys), [named[k].eqNullSafe(updates[k]) for k in keys], "left_anti")
        merged = others.unionByName(kept).unionByName(updates)
    versions = list_versions(spark, root)
    target = f"{root}/version={(versions[-1] + 1 if versions else 1):08d}"
    return write_table(merged, target)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of ``folder`` (empty when it does not exist)."""
    fs, hpath, _ = _fs_and_path(spark, folder)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath)]
