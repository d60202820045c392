"""A content-addressed archive of WARC records.

The archive keeps each distinct payload once, under its SHA-256 digest, and the exact headers of every
record in a table of their own.  Reading joins the two by the digest computed anew from the stored
bytes, so a damaged payload is never taken for the original.  All work is done by Spark's own
functions, and payloads move once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .work_tables import broadcast_if_small

#: Payloads of fewer bytes are always written as responses: a revisit would save nothing.
REVISIT_BYTES = 100

_END = "\r\n"


def _header(captured: str) -> Column:
    """Everything of a record that stands before its payload."""
    def field(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value)

    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}Content-Length: "),
                    F.col("payload_bytes").cast("string"), F.lit(_END * 2))
    block = F.length(http) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    lines = F.concat_ws(
        _END, F.lit("WARC/1.1"), field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("page_id").cast("string"), F.lit(">"))),
        field("WARC-Date", F.lit(captured)), field("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", "")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        field("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to").cast("string"), F.lit(">"))),
        F.lit("Content-Type: application/http; msgtype=response"), field("Content-Length", block.cast("string")))
    return F.concat(lines, F.lit(_END * 2), http)


def write_archive(pages: DataFrame, folder: str, captured: str) -> None:
    """Write one record per page ``(page_id, url, html)``, captured at the given time, to ``folder``.

    The payload is the html in UTF-8 (NULL: empty).  Of the records with one payload of at least
    ``REVISIT_BYTES``, that with the smallest id is a response and the others revisit it; smaller
    ones are all responses.  Rows without an id, or with the id of the response, are responses too.
    A NULL url leaves out the target URI.  Other columns are ignored.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    digest = F.sha2(payload, 256)
    pages.select("page_id", "url", digest.alias("digest"), F.octet_length(payload).cast("bigint").alias("payload_bytes")
                 ).write.parquet(f"{folder}/captures")
    captures = spark.read.parquet(f"{folder}/captures")
    (captures.where(F.col("payload_bytes") >= REVISIT_BYTES).groupBy("digest")
     .agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
     .select("digest", "first").write.parquet(f"{folder}/repeated"))
    repeated = broadcast_if_small(spark.read.parquet(f"{folder}/repeated"))
    (captures.join(repeated, "digest", "left")
     .withColumn("refers_to", F.when(F.col("page_id") != F.col("first"), F.col("first")))
     .select("page_id", "digest", _header(captured).alias("header")).write.parquet(f"{folder}/headers"))
    (pages.select(digest.alias("digest"), payload.alias("payload")).dropDuplicates(["digest"])
     .select("payload").write.parquet(f"{folder}/payloads"))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All records of an archive, rebuilt by joining headers to payloads.

    Columns: ``page_id``, ``header`` (exact), ``record_type``, ``refers_to``, ``payload_digest``,
    ``payload_bytes``, ``payload`` (of a revisit: the payload it refers to) and ``record`` (the bytes
    of the WARC record).  The payload columns are NULL where the stored bytes are damaged.
    """
    headers = spark.read.parquet(f"{folder}/headers")
    payloads = spark.read.parquet(f"{folder}/payloads").select(
        "payload", F.sha2("payload", 256).alias("digest"), F.octet_length("payload").cast("bigint").alias("payload_bytes"))

    def value(name: str, pattern: str) -> Column:
        return F.nullif(F.regexp_extract("header", rf"(?m)^{name}: {pattern}\r?$", 1), F.lit(""))

    own = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return (headers.join(payloads.withColumn("payload_digest", F.col("digest")), "digest", "left")
            .select("page_id", "header", value("WARC-Type", "(.*?)").alias("record_type"),
                    value("WARC-Refers-To", "<urn:page:(.*?)>").cast(headers.schema["page_id"].dataType).alias("refers_to"),
                    "payload_digest", "payload_bytes", "payload")
            .withColumn("record", F.concat(F.col("header").cast("binary"), own, F.lit(b"\r\n\r\n"))))


def export_warc(records: DataFrame, folder: str) -> None:
    """Write the records of ``read_archive`` as gzipped WARC files that any WARC reader accepts."""
    text = F.expr("substring(record, 1, octet_length(record) - 4)").cast("string")
    records.select(text.alias("value")).write.option("lineSep", _END * 2).option("compression", "gzip").text(folder)
