"""Remove lines that repeat an earlier line of the corpus, exactly or but for one word.

Two lines are within one edit if one word of the one has been replaced, inserted or deleted.  Then
they agree after leaving out one word of either or both: the deletion neighbourhood.  Every variant is
emitted under a hashed key, equal keys are joined, and the pairs found are verified.

To emit variants only where they can meet, lines are first filed under their halves: an edit leaves
either the first or the second half as it was, so a line whose halves are both unique has no
neighbour.  This drops no pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import list_array, pieces, texts_of
from .words import NOT_BLANK, RangeHashes, mix, split_words
from .work_tables import WorkTables, broadcast_if_small

#: By default, lines of fewer words are only removed if an earlier line has exactly their words.
FUZZY_WORDS = 8


def _lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All lines of the texts, with the text of each and its number there."""
    lines = pc.split_pattern(texts, "\n")
    counts = np.asarray(pc.list_value_length(lines)).astype(np.int64)
    first = np.cumsum(counts) - counts
    owner = np.repeat(np.arange(len(texts)), counts)
    return texts_of(lines.flatten()), owner, np.arange(counts.sum()) - first[owner]


class LineHashes:
    """Hashes of 16 bytes that tell lines apart; with 8, a corpus of 10^12 lines would hold pairs of different lines taken for equal."""

    def __init__(self, ranges: RangeHashes, hashes: np.ndarray):
        self.ranges, self.others = ranges, RangeHashes(mix(~hashes))

    def of(self, start: np.ndarray, stop: np.ndarray) -> pa.Array:
        both = np.stack([self.ranges.of(start, stop), self.others.of(start, stop)], axis=1)
        ends = np.arange(len(both) + 1, dtype=np.int32) * 16
        return pa.Array.from_buffers(pa.binary(), len(both), [None, pa.py_buffer(ends), pa.py_buffer(both)])


_FILED = "id bigint, line int, words int, hash binary, halves array<bigint>"


def _file(batches: Iterator[pa.RecordBatch], fuzzy_words: int) -> Iterator[pa.RecordBatch]:
    """Every line that has words, with the hash of its words and the keys of its halves.

    A partner has as many words, or one more or less; the halves are cut by the smaller count.
    """
    for batch in batches:
        texts = texts_of(batch.column(1))
        for low, high in pieces(texts):
            lines, owner, number = _lines(texts.slice(low, high - low))
            words = split_words(lines, NOT_BLANK)
            full = np.flatnonzero(words.counts)
            start, stop, size = words.first[full], words.first[full + 1], words.counts[full]
            ranges, keys = RangeHashes(words.hashes), []
            for least in (size, size - 1):
                half = least // 2
                label = mix(least.astype(np.uint64) * np.uint64(2))
                keys += [ranges.of(start, start + half) ^ label, ranges.of(stop - (least - half), stop) ^ ~label]
            fuzzy = size >= fuzzy_words
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner[full] + low)), pa.array(number[full].astype(np.int32)),
                 pa.array(size.astype(np.int32)), LineHashes(ranges, words.hashes).of(start, stop),
                 list_array(np.stack(keys, axis=1)[fuzzy].ravel().view(np.int64), np.where(fuzzy, len(keys), 0))],
                names=["id", "line", "words", "hash", "halves"])


_VARIANTS = "id bigint, line int, hash binary, key bigint, place int, sequence array<bigint>"


def _vary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The chosen lines of each text ``(id, text, lines)`` with every word left out in turn.

    ``place`` is the word left out; -1 marks the whole line, which also carries its words.  Lines are
    chosen by number and hash, as texts that share an id may have different lines at a number.
    """
    for batch in batches:
        ids, texts, chosen = batch.column(0), texts_of(batch.column(1)), batch.column(2)
        for low, high in pieces(texts):
            lines, owner, _ = _lines(texts.slice(low, high - low))
            first = np.searchsorted(owner, np.arange(high - low + 1))
            wanted = chosen.slice(low, high - low)
            text = np.repeat(np.arange(high - low), np.asarray(wanted.value_lengths()))
            lines_wanted = wanted.flatten()
            number, expected = np.asarray(lines_wanted.field("line")), lines_wanted.field("hash")
            there = first[text] + number < first[text + 1]
            text, number, expected = text[there], number[there], expected.filter(pa.array(there))
            words = split_words(lines.take(pa.array(first[text] + number)), NOT_BLANK)
            start, stop, size = words.first[:-1], words.first[1:], words.counts
            ranges, line = RangeHashes(words.hashes), words.owners()
            whole, hashes = ranges.of(start, stop), LineHashes(ranges, words.hashes).of(start, stop)
            left_out = np.arange(len(words.hashes))
            keys = ranges.without(start[line], stop[line], left_out)
            rows = np.append(np.arange(len(size)), line)
            varied = pa.RecordBatch.from_arrays(
                [ids.take(pa.array(text[rows] + low)), pa.array(number[rows].astype(np.int32)),
                 hashes.take(pa.array(rows)), pa.array(np.append(whole, keys).view(np.int64)),
                 pa.array(np.append(np.full(len(size), -1), left_out - start[line]).astype(np.int32)),
                 pa.concat_arrays([list_array(words.hashes.view(np.int64), size),
                                   pa.nulls(len(line), pa.list_(pa.int64()))])],
                names=["id", "line", "hash", "key", "place", "sequence"])
            yield varied.filter(pc.equal(hashes, expected).take(pa.array(rows)))


def within_one_word(one: list[int], two: list[int]) -> bool:
    """Whether replacing, inserting or deleting at most one word turns ``one`` into ``two``."""
    if len(one) > len(two):
        one, two = two, one
    if len(two) - len(one) > 1:
        return False
    same = next((i for i, (a, b) in enumerate(zip(one, two)) if a != b), len(one))
    return one[same + (len(one) == len(two)):] == two[same + 1:]


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        near = [within_one_word(a, b) for a, b in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
        yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(near, pa.bool_()))], names=["hash"])


def _near_repeats(docs: DataFrame, distinct: DataFrame, tables: WorkTables) -> DataFrame:
    """Hashes of the lines that differ by one word from a line whose first place is earlier."""
    filed = distinct.select("hash", F.explode("halves").alias("key"))
    line = F.xxhash64("hash")  # a number, so that Spark aggregates without sorting
    shared = filed.groupBy("key").agg(F.min(line).alias("a"), F.max(line).alias("b")).where("a <> b").select("key")
    candidates = filed.join(tables.save("shared_halves", shared).hint("merge"), "key", "left_semi").select("hash").distinct()
    first = tables.save("candidates", distinct.join(candidates, "hash", "left_semi").select("hash", "first.*"))
    chosen = tables.save("chosen", first.groupBy("id").agg(F.collect_set(F.struct("line", "hash")).alias("lines")))
    varied = tables.save("varied", docs.join(broadcast_if_small(chosen, first), "id")
                         .select("id", "text", "lines").mapInArrow(_vary, _VARIANTS))
    lines = varied.where("place < 0").select("hash", "sequence").dropDuplicates(["hash"])
    variants = varied.where("place >= 0").select("key", "place", F.struct("id", "line", "hash").alias("one"))

    # A word replaced: the same place left out.  A word inserted: one line whole, the other without it.
    replaced = variants.groupBy("key", "place").agg(
        F.min("one").alias("other"), F.max("one").alias("last")).where("other < last").drop("last")
    whole = varied.where("place < 0").select("key", F.struct("id", "line", "hash").alias("other"))
    pairs = (variants.join(tables.save("replaced", replaced).hint("merge"), ["key", "place"]).select("one", "other")
             .unionByName(variants.join(whole.hint("merge"), "key").select("one", "other"))
             .where("one.id <> other.id or one.line <> other.line")
             .select(F.greatest("one", "other").alias("later"), F.least("one", "other").alias("earlier"))
             .groupBy(F.col("later.hash").alias("hash")).agg(F.min("earlier").alias("earliest"))
             .select("hash", F.col("earliest.hash").alias("partner")))
    partner = lines.select(F.col("hash").alias("partner"), F.col("sequence").alias("other"))
    return pairs.join(lines, "hash").join(partner, "partner").select("hash", "sequence", "other").mapInArrow(_verify, "hash binary")


def remove_repeated_lines(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                          fuzzy_words: int = FUZZY_WORDS) -> DataFrame:
    """``(id, text, n_lines, n_removed)``: every document without the lines that repeat earlier ones.

    Lines are ordered by document id, then place.  A line goes if an earlier one has the same words
    (white space and the case of A-Z aside), or, from ``fuzzy_words`` words on, differs by one word.
    The earliest of equal lines stays unless a line before it is near.  Lines without words stay.

    NULL texts stay NULL, with 0 lines.  Rows with a NULL id stay whole, and no line is removed on
    their account.  Rows that share an id count as one document: a line is removed from all of them.
    """
    tables = WorkTables(docs.sparkSession, "remove_repeated_lines")
    docs = docs.select(F.col(f"`{doc_id}`").cast("bigint").alias("id"), F.col(f"`{text}`").alias("text"))
    lines = tables.save("lines", docs.where("id is not null").mapInArrow(
        lambda batches: _file(batches, fuzzy_words), _FILED))
    distinct = tables.save("distinct", lines.groupBy("hash").agg(
        F.min(F.struct("id", "line")).alias("first"), F.max(F.struct("id", "line")).alias("last"),
        F.first("halves").alias("halves")))
    near = tables.save("near", _near_repeats(docs, distinct, tables)).withColumn("near", F.lit(True))
    repeated = tables.save("repeated", distinct.join(near, "hash", "left").where("near or first < last")
                           .select("hash", "first", F.coalesce("near", F.lit(False)).alias("near")))
    gone = (lines.select("hash", "id", "line").join(broadcast_if_small(repeated), "hash")
            .where(F.col("near") | (F.struct("id", "line") > F.col("first")))
            .groupBy("id").agg(F.collect_set("line").alias("gone")))
    kept = docs.join(tables.save("gone", gone).hint("merge"), "id", "left")
    parts = F.split("text", "\n", -1)
    left = F.transform(F.array_except(F.sequence(F.lit(0), F.size("parts") - 1), F.col("gone")), lambda i: F.col("parts")[i])
    return (kept.withColumn("parts", parts)
            .select("id", F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")).alias("text"),
                    F.greatest(F.coalesce(F.size("parts"), F.lit(0)), F.lit(0)).cast("bigint").alias("n_lines"),
                    F.coalesce(F.size("gone"), F.lit(0)).cast("bigint").alias("n_removed")))
