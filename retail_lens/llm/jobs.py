"""The operators of this subpackage applied to whole tables: ``job(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_lens.sources.tables import read_table

from .decontamination import benchmark_overlap
from .language_id import identify_language, learn_profiles
from .lexical_search import index_documents, search
from .licenses import NOTICES, PHRASES, license_matches
from .line_dedup import remove_repeated_lines
from .mixture import mix_sources
from .packing import pack_documents
from .personal_data import personal_data
from .shingle_join import similar_groups
from .simhash import simhash_groups
from .token_alignment import align_tokens
from .warc_archive import read_archive, write_archive
from .winnowing import edit_sensitivity
from .work_tables import WorkTables


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices in every document, with the labels they stand for."""
    templates = PHRASES + NOTICES
    found = license_matches(documents(spark, tables_dir), templates, ["doc_id"])
    phrase = F.filter(F.arrays_zip("match_template", "match_start"), lambda m: m.match_template < len(PHRASES))
    labels = F.array(*[F.lit(t.label) for t in templates])
    strengths = F.array(*[F.lit(t.strength) for t in templates])

    def joined(indexes):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(indexes, lambda i: labels[i]))), ",")

    starts = F.transform("phrases", lambda m: m.match_start)
    return found.withColumn("phrases", phrase).select(
        "doc_id", "n_words", F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        joined(F.transform("phrases", lambda m: m.match_template)).alias("base_labels"),
        joined(F.col("match_template")).alias("labels"),
        F.coalesce(F.array_max(F.transform("match_template", lambda i: strengths[i])), F.lit(0.0)).alias("score"))


def near_identical_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near-identical ones: 3-word shingles, Jaccard 0.9 or more."""
    return (similar_groups(documents(spark, tables_dir), length=3, percent=90)
            .withColumnRenamed("id", "doc_id"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats ten or more consecutive words of benchmark items."""
    found = benchmark_overlap(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"), ["doc_id"])
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def held_out(doc_id: str = "doc_id"):
    """A quarter of the documents, chosen by a checksum of their id, on which accuracy is measured."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(4)) == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of those that are not held out."""
    docs = documents(spark, tables_dir)
    profiles = learn_profiles(docs.where(~held_out()))
    return (identify_language(docs, profiles, ["doc_id"])
            .select("doc_id", held_out().alias("held_out"), "lang_pred", "score"))


def fingerprint_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of the document with its second half replaced."""
    return edit_sensitivity(documents(spark, tables_dir)).withColumnRenamed("id", "doc_id")


def vocabulary_path(name: str = "byte_bpe_50k.tiktoken") -> str:
    """A file, by default that of byte-pair ranks, in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as packed sequences of 4,096 tokens."""
    return pack_documents(documents(spark, tables_dir), vocabulary_path())


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to a content-addressed WARC archive and read back from it."""
    folder = WorkTables(spark, "archived_pages").folder
    write_archive(read_table(spark, tables_dir, "pages"), folder, captured="2024-01-01T00:00:00Z")
    return read_archive(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


#: Kinds counted one by one; the others only appear among all spans.
COUNTED_KINDS = ["email", "ip", "card", "phone"]


def personal_data_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of e-mail and IP addresses, card, phone and account numbers and secrets in every document.

    ``scores`` holds how sure each of ``spans`` is (0 to 1), in the same order.
    """
    found = personal_data(documents(spark, tables_dir), ["doc_id"])

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    counted = F.filter("spans", lambda s: s["kind"].isin(COUNTED_KINDS))
    return found.select("doc_id", *map(count, COUNTED_KINDS), F.sha2(listed(counted), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"), F.transform("spans", lambda s: s["score"]).alias("scores"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A training order of all documents in which small sources are repeated up to twice."""
    return mix_sources(documents(spark, tables_dir), max_repeats=2.0).select("doc_id", "source", "epoch", "mix_order")


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line exactly or but for one word."""
    return remove_repeated_lines(documents(spark, tables_dir)).withColumnRenamed("id", "doc_id")


def similar_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its similarity fingerprint and the group that near fingerprints connect it to."""
    return simhash_groups(documents(spark, tables_dir)).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def passage_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    tables = WorkTables(spark, "passage_search")
    index, vocabulary = index_documents(documents(spark, tables_dir), tables)
    return search(index, vocabulary, read_table(spark, tables_dir, "benchmark"), tables)


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a word-piece tokenizer align in every document."""
    files = vocabulary_path("byte_bpe_50k.json"), vocabulary_path("piece_bpe_32k.model")
    return align_tokens(documents(spark, tables_dir), *files, ["doc_id"])
