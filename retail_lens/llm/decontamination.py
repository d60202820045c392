"""Find benchmark passages in documents.

A document is contaminated where it repeats a run of consecutive words (a window) of a benchmark
item.  Whoever contains a window contains each of its shingles (runs of a few words), so one of them is a
sufficient prefix: every window is filed under its rarest shingle.  Shingles of the documents are joined
with those prefixes; the place of the shingle in the window gives the only possible start, windows that
would leave the document are dropped, and the others are compared word by word.

Both sides are tables, so neither has to fit a task.  All that tasks share is a bitmap of bounded size,
which keeps most shingles that are no prefix out of the join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from .batches import list_array, pieces, texts_of
from .words import ALPHANUMERIC, Words, sequence_hashes, split_words
from .work_tables import WorkTables, broadcast_if_small, join_with_frequent

#: Words in a shingle; an item of fewer words is one shingle.
SHINGLE = 5

#: Most bits of the bitmap of prefixes, 32 MB.  A fuller bitmap lets more shingles into the join; results stay the same.
FILTER_BITS = 1 << 28

#: Bits set for each prefix, and bits in the bitmap for each prefix while it is below its largest size.
PROBES, BITS_EACH = 4, 32

#: Shingles handed over at a time.
_ROWS = 1 << 14


def _ranges(values: np.ndarray, start: np.ndarray, stop: np.ndarray) -> pa.Array:
    """A list column of the ``values`` from each start up to its stop."""
    sizes = stop - start
    at = np.repeat(start - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    return list_array(values[at].view(np.int64), sizes)


def _shingles(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Position and hash of every run of ``length`` words that lies in one text."""
    found, owner = sequence_hashes(words.hashes, length), words.owners()
    at = np.flatnonzero(owner[:len(found)] == owner[length - 1:]) if len(found) else np.empty(0, np.int64)
    return at, found[at]


_PLACES = "item bigint, id string, place int, length int, token bigint, words array<bigint>"


def _places(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The shingles of items ``(item, id, text)``, each with the words of the window that starts there, if one does."""
    for batch in batches:
        texts = texts_of(batch.column(2))
        for low, high in pieces(texts):
            words = split_words(texts.slice(low, high - low), ALPHANUMERIC)
            for length in range(1, min(SHINGLE, window) + 1):
                at, token = _shingles(words, length)
                owner = np.searchsorted(words.first, at, "right") - 1
                if length < min(SHINGLE, window):
                    whole = words.counts[owner] == length
                    at, token, owner = at[whole], token[whole], owner[whole]
                size = np.minimum(words.counts[owner], window)
                size[at + size > words.first[owner + 1]] = 0
                for part in range(0, len(at), _ROWS):
                    cut = slice(part, part + _ROWS)
                    rows = pa.array(owner[cut] + low)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(rows), batch.column(1).take(rows),
                         pa.array((at - words.first[owner])[cut].astype(np.int32)),
                         pa.array(np.full(len(rows), length, np.int32)), pa.array(token[cut].view(np.int64)),
                         _ranges(words.hashes, at[cut], (at + size)[cut])],
                        names=["item", "id", "place", "length", "token", "words"])


def file_windows(items: DataFrame, tables: WorkTables, window: int) -> DataFrame:
    """``(token, length, windows)``: the distinct windows of items ``(id, text)`` under their rarest shingle.

    Of each window there are the place of the shingle in it (``skip``), its ``words`` and the ``ids`` of its items.
    """
    items = items.withColumn("item", F.monotonically_increasing_id()).select("item", "id", "text")
    places = tables.save("places", items.mapInArrow(lambda batches: _places(batches, window), _PLACES))
    counts = tables.save("counts", places.groupBy("token").agg(F.count("*").alias("seen")))
    inside = Window.partitionBy("item").orderBy("place").rowsBetween(0, max(0, window - SHINGLE))
    rarest = (join_with_frequent(places, counts, "token", "seen")
              .withColumn("rarest", F.min(F.struct("seen", "token", "place", "length")).over(inside))
              .where(F.size("words") > 0)
              .select("rarest.token", "rarest.length", (F.col("rarest.place") - F.col("place")).alias("skip"), "words", "id"))
    return tables.save("windows", rarest.groupBy("token", "length", "skip", "words").agg(F.collect_set("id").alias("ids"))
                       .groupBy("token", "length").agg(F.collect_list(F.struct("skip", "words", "ids")).alias("windows")))


class PrefixFilter:
    """A bitmap that holds all prefixes, and by chance few other shingles."""

    def __init__(self, windows: DataFrame, most_bits: int):
        sizes = windows.groupBy("length").count().collect()  # at most one row per shingle length
        self.lengths = sorted(r["length"] for r in sizes)
        wanted = BITS_EACH * sum(r["count"] for r in sizes)
        self.bits = min(most_bits, 1 << max(16, wanted.bit_length()))
        low, high = F.col("token").bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned("token", 32)
        probes = F.array(*[(low + high * i).bitwiseAND(self.bits - 1) for i in range(PROBES)])
        cells = (windows.select(F.explode(probes).alias("bit"))
                 .groupBy(F.shiftright("bit", 6).alias("cell"))
                 .agg(F.expr("bit_or(shiftleft(1L, cast(bit & 63 as int)))").alias("set")).toArrow())
        self.cells = np.zeros(self.bits // 64, np.int64)
        self.cells[np.asarray(cells["cell"])] = np.asarray(cells["set"])

    def maybe(self, tokens: np.ndarray) -> np.ndarray:
        """Positions of the tokens that may be prefixes; no prefix is missed."""
        at, cells = np.arange(len(tokens)), self.cells.view(np.uint64)
        for i in range(PROBES):
            own = tokens[at]
            bit = ((own & np.uint64(0xFFFFFFFF)) + (own >> np.uint64(32)) * np.uint64(i)) & np.uint64(self.bits - 1)
            at = at[(cells[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) == 1]
        return at


def _read(docs: DataFrame, kept: int, at: int, prefixes: PrefixFilter, window: int) -> DataFrame:
    """Two kinds of rows for documents ``(row, kept columns, ...)`` whose text is column ``at``.

    Rows with ``n_words`` are the documents.  Rows with a ``token`` are shingles that may be prefixes: their
    ``place``, the words around them that a window can reach, and how many of those stand ``before``.
    """
    added = StructType.fromDDL("n_words bigint, token bigint, place int, before int, around array<bigint>")
    fields = [StructField(f.name, f.dataType, True) for f in docs.schema.fields[:1 + kept]]
    names = [f.name for f in fields] + added.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(batch.column(at))
            for low, high in pieces(texts):
                words = split_words(texts.slice(low, high - low), ALPHANUMERIC)
                size = high - low
                yield pa.RecordBatch.from_arrays(
                    [batch.column(i).slice(low, size) for i in range(1 + kept)]
                    + [pa.array(words.counts), pa.nulls(size, pa.int64()), pa.nulls(size, pa.int32()),
                       pa.nulls(size, pa.int32()), pa.nulls(size, pa.list_(pa.int64()))], names=names)
                for length in prefixes.lengths:
                    place, token = _shingles(words, length)
                    chosen = prefixes.maybe(token)
                    for part in range(0, len(chosen), _ROWS):
                        own = chosen[part:part + _ROWS]
                        start, size = place[own], len(own)
                        text = np.searchsorted(words.first, start, "right") - 1
                        first = np.maximum(words.first[text], start - (window - length))
                        last = np.minimum(words.first[text + 1], start + window)
                        yield pa.RecordBatch.from_arrays(
                            [batch.column(0).take(pa.array(text + low))]
                            + [pa.nulls(size, batch.column(i).type) for i in range(1, 1 + kept)]
                            + [pa.nulls(size, pa.int64()), pa.array(token[own].view(np.int64)),
                               pa.array((start - words.first[text]).astype(np.int32)),
                               pa.array((start - first).astype(np.int32)), _ranges(words.hashes, first, last)], names=names)

    return docs.mapInArrow(run, StructType(fields + added.fields))


def _occurrences(shingles: DataFrame, windows: DataFrame, tables: WorkTables) -> DataFrame:
    """``(row, start, end, ids)`` of every window that occurs in a document."""
    seen = shingles.groupBy("token").agg(F.count("*").alias("seen"))
    wanted = tables.save("wanted", windows.join(seen, "token"))
    same = F.filter("windows", lambda w: (w.skip <= F.col("before")) & (
        F.slice("around", F.greatest(F.col("before") - w.skip, F.lit(0)) + 1, F.size(w.words)) == w.words))
    return (join_with_frequent(shingles, wanted, "token", "seen")
            .select("row", "place", F.explode(same).alias("window"))
            .select("row", (F.col("place") - F.col("window.skip")).alias("start"), F.size("window.words").alias("size"), "window.ids")
            .select("row", "start", (F.col("start") + F.col("size")).alias("end"), "ids"))


def _merged(found: DataFrame) -> DataFrame:
    """One row per document with occurrences: hit words, ids of the items, and ranges that neither overlap nor touch."""
    in_order = Window.partitionBy("row").orderBy("start", "end")
    upto = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (found.withColumn("apart", F.coalesce((F.col("start") > upto).cast("int"), F.lit(1)))
            .withColumn("range", F.sum("apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("row", "range").agg(F.min("start").cast("bigint").alias("start"), F.max("end").cast("bigint").alias("end"),
                                         F.flatten(F.collect_set("ids")).alias("ids"))
            .groupBy("row").agg(F.sum(F.col("end") - F.col("start")).alias("n_hit"),
                                F.array_sort(F.array_distinct(F.flatten(F.collect_list("ids")))).alias("item_ids"),
                                F.array_sort(F.collect_list(F.struct("start", "end"))).alias("hits")))


def benchmark_overlap(docs: DataFrame, items: DataFrame, keep: list[str], *, text: str = "text",
                      item_id: str = "item_id", item_text: str = "text", window: int = 10,
                      filter_bits: int = FILTER_BITS) -> DataFrame:
    """The ``keep`` columns of every document with what it shares with the benchmark.

    Adds ``n_words``, ``n_hit`` (words inside any occurrence of a window), ``item_ids`` (text, sorted;
    the items with an occurring window) and ``hits`` (ranges of hit words, end exclusive).  Words are
    runs of digits, letters a-z and characters beyond ASCII after lower-casing A-Z.  An item of fewer
    than ``window`` words is one window.  A kept column with the name of an added one gives way to it.

    NULL texts and items without words match nothing; a NULL item id appears as ``""``.  Documents are
    told apart by their place in the table, so NULL and repeated ids keep their rows.  ``filter_bits``, a power of
    two from 64 on, bounds the bitmap that every task holds.
    """
    tables = WorkTables(docs.sparkSession, "benchmark_overlap")
    items = items.select(F.coalesce(F.col(f"`{item_id}`").cast("string"), F.lit("")).alias("id"),
                         F.col(f"`{item_text}`").alias("text")).where("text is not null").distinct()
    windows = file_windows(items, tables, window)

    keep = [c for c in dict.fromkeys(keep) if c.lower() not in ("n_words", "n_hit", "item_ids", "hits")]
    columns = [F.monotonically_increasing_id().alias("row"), *[F.col(f"`{c}`").alias(f"kept_{i}") for i, c in enumerate(keep)]]
    at = 1 + keep.index(text) if text in keep else len(columns)  # a kept text is handed over once
    source = docs.select(*columns, *([] if text in keep else [F.col(f"`{text}`").alias("text")]))
    read = tables.save("read", _read(source, len(keep), at, PrefixFilter(windows, filter_bits), window))

    shingles = read.where("token is not null").select("row", "token", "place", "before", "around")
    found = tables.save("found", _occurrences(shingles, windows, tables))
    overlap = tables.save("overlap", _merged(found))
    none = F.array()
    return (read.where("n_words is not null").drop("token", "place", "before", "around")
            .join(broadcast_if_small(overlap, found), "row", "left")
            .select(*[F.col(f"kept_{i}").alias(c) for i, c in enumerate(keep)], "n_words",
                    F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
                    F.coalesce("item_ids", none.cast("array<string>")).alias("item_ids"),
                    F.coalesce("hits", none.cast("array<struct<start:bigint,end:bigint>>")).alias("hits")))
