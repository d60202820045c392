"""A corpus of documents made ready for training, stage by stage.

Each stage takes the documents that the one before it kept and is written before the next one reads
it, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_lens.llm.decontamination import benchmark_overlap
from retail_lens.llm.jobs import vocabulary_path
from retail_lens.llm.language_id import in_known_language, learn_profiles
from retail_lens.llm.mixture import mix_sources
from retail_lens.llm.packing import pack_documents
from retail_lens.llm.shingle_join import similar_groups
from retail_lens.llm.work_tables import WorkTables, broadcast_if_small
from retail_lens.sources.tables import read_table


def private(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with a private name for each column, so that no computed column can clash with one; and the names."""
    names = {c: f"__doc_{i}" for i, c in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def public(docs: DataFrame, names: dict[str, str]) -> DataFrame:
    """The columns of the documents under their own names again."""
    return docs.select(*names.values()).toDF(*names)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language of the labelled ones; texts in others, without letters or NULL go.

    Repeated rows stay or go together; without any labelled text all go.
    """
    return in_known_language(docs, learn_profiles(docs))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the first in the table, of each group that shares 80% of its 5-word shingles.

    Rows are told apart by their place, so repeated rows are copies like any others and NULL ids do no
    harm.  NULL texts and texts without words resemble nothing and stay.
    """
    tables = WorkTables(spark, "one_of_each_group")
    rows = tables.save("rows", docs.withColumn("__row", F.monotonically_increasing_id()))
    groups = similar_groups(rows, doc_id="__row", length=5, percent=80)
    others = tables.save("others", groups.where("component_id < id").select(F.col("id").alias("__row")))
    return rows.join(broadcast_if_small(others), "__row", "left_anti").drop("__row")


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no ten consecutive words of a benchmark item; NULL and empty texts stay."""
    rows, names = private(docs)
    found = benchmark_overlap(rows, read_table(spark, sf_dir, "benchmark"), rows.columns, text=names["text"])
    return public(found.where("n_hit = 0"), names)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document at least once, those of small sources up to twice.

    A NULL source is a source of its own; documents without words are used once per whole epoch.
    """
    rows, names = private(docs)
    return public(mix_sources(rows, doc_id=names["doc_id"], text=names["text"], source=names["source"], max_repeats=2.0), names)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of 4,096 ids; NULL and empty texts add none, repeated rows are packed each time."""
    return pack_documents(docs, vocabulary_path())


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("mixture", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table of documents, each written to the shared folder."""
    tables = WorkTables(spark, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = tables.save(name, stage(spark, docs, sf_dir))
    return docs
