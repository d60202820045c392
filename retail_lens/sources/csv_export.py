"""Headed UTF-8 CSV export that round-trips text exactly.

Spark's CSV writer trims surrounding spaces and escapes quotes with a
backslash by default; both are switched off here so that values such as
``" Dubai "`` and ``a "b", c`` come back unchanged.  NULL is written as an
empty field and an empty string as ``""``.  Timestamps keep microseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}

READ_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "mode": "FAILFAST",
    # An unquoted empty field is NULL; a quoted empty field is the empty string.
    "nullValue": "\u0000",
    "emptyValue": "",
}


#: Rows of a file, so that many tasks can read an export.
ROWS_PER_FILE = 50_000


def export_csv(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write ``df`` as a folder of headed CSV part files, of at most ``rows_per_file`` rows unless that is 0.

    A file whose fields may hold line breaks is read by one task, so what a task reads is bounded by the rows of a file.
    """
    df.write.mode("overwrite").options(**WRITE_OPTIONS, maxRecordsPerFile=rows_per_file).csv(path)


def read_exported(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export back: every field as text, then cast to ``schema``'s types."""
    text_schema = StructType.fromJson({"type": "struct", "fields": [
        {"name": f.name, "type": "string", "nullable": True, "metadata": {}} for f in schema.fields]})
    raw = spark.read.options(**READ_OPTIONS).schema(text_schema).csv(path)
    return raw.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])
