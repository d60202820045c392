"""Run vectorised text functions over the rows of a DataFrame, batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

#: Text is worked on in pieces of about this many bytes, and at most so many
#: rows, so the arrays of one piece stay small whatever the batch size.  A longer text is one piece of its own and is always taken whole.
PIECE_BYTES, PIECE_ROWS = 1 << 18, 1 << 15

_TEXT = "__text"


def append_columns(df: DataFrame, text: str, keep: list[str], schema: str,
                   compute: Callable[[pa.Array], list[pa.Array]], *, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """The ``keep`` columns of ``df`` followed by columns computed from its ``text`` column.

    ``schema`` declares the new columns; ``compute`` gets the texts of a run of rows (a large_string
    array, NULL read as empty) and returns one array per new column.  A kept column with the name of
    a new one gives way to it.  Rows are neither moved nor merged, so NULL or repeated ids are fine.
    """
    added = StructType.fromDDL(schema)
    keep = [c for c in keep if c.lower() not in {f.name.lower() for f in added}]
    apart = [] if text in keep else [F.col(f"`{text}`").alias(_TEXT)]  # a kept text is handed over once
    at = len(keep) if apart else keep.index(text)
    source = df.select(*[F.col(f"`{c}`") for c in keep], *apart)
    fields = [StructField(f.name, f.dataType, True) for f in source.schema.fields[:len(keep)]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(batch.column(at))
            for low, high in pieces(texts, piece_bytes):
                new = compute(texts.slice(low, high - low))
                old = [batch.column(i).slice(low, high - low) for i in range(len(keep))]
                yield pa.RecordBatch.from_arrays(old + new, names=keep + added.names)

    return source.mapInArrow(run, StructType(fields + added.fields))


def texts_of(column: pa.Array) -> pa.Array:
    """The column as large_string with NULL read as empty."""
    return column.cast(pa.large_string()).fill_null("")


def offsets_of(texts: pa.Array) -> np.ndarray:
    """Byte offsets of the texts in their data buffer, one more than there are texts."""
    if len(texts) == 0:
        return np.zeros(1, np.int64)
    return np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]


def pieces(texts: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of about ``limit`` bytes of text, at least one row each."""
    ends = offsets_of(texts)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(ends, ends[low] + limit, "right")) - 1)
        high = min(high, low + PIECE_ROWS, len(texts))
        yield low, high
        low = high


def list_array(values: np.ndarray, counts: np.ndarray, kind: pa.DataType | None = None) -> pa.Array:
    """A list column: row i holds the next ``counts[i]`` of ``values``."""
    ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values, kind))
