"""Fingerprint texts by winnowing.

All k-grams of a text are hashed with a rolling polynomial, and of every window of consecutive hashes
the smallest is chosen, the rightmost if several are.  Two texts that share a passage of at least
``K + WINDOW - 1`` characters therefore share a chosen hash, and shared passages shorter than ``K``
are never reported.  Positions are kept, so a match can be located.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .batches import texts_of
from .words import mix

#: Characters in a k-gram and k-grams in a window: passages of 64 characters or more are found.
K, WINDOW = 25, 40

#: Window minima are taken over stretches of so many hashes, so that a position fits 24 bits.
_STRETCH = (1 << 24) - WINDOW

#: Bytes of text in a range of neighbouring documents, and the fewest ranges, so that small tables use all cores too.
BLOCK_BYTES, LEAST_BLOCKS = 1 << 29, 256

_BASE = 0x9E3779B97F4A7C15
_PLACE = np.uint64((1 << 24) - 1)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def gram_hashes(points: np.ndarray, k: int = K) -> np.ndarray:
    """Hash of every k-gram, built by doubling: a hash of 2n characters joins two of n."""
    total, done, power = np.zeros(len(points) + 1, np.uint64), 0, _BASE
    part = points.astype(np.uint64) + np.uint64(1)
    for bit in range(k.bit_length()):
        if k >> bit & 1:
            total = total[:len(part) - done] * np.uint64(power) + part[done:] if done else part
            done += 1 << bit
        size = len(part) - (1 << bit)
        if size <= 0:
            break
        part = part[:size] * np.uint64(power) + part[1 << bit:]
        power = power * power % (1 << 64)
    return mix(total[:max(0, len(points) - k + 1)])


def winnow(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes chosen from a text.

    A text with fewer k-grams than a window is one window; one shorter than ``K`` has its whole
    sequence as its only k-gram; an empty text has no fingerprint.
    """
    if not len(points):
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    hashes = gram_hashes(points, min(K, len(points)))
    window = min(WINDOW, len(hashes))
    chosen = []
    for low in range(0, len(hashes) - window + 1, _STRETCH):
        own = hashes[low:low + _STRETCH + window - 1]
        least = (own & ~_PLACE) | (_PLACE - np.arange(len(own), dtype=np.uint64))
        wide = 1
        while wide * 2 <= window:
            least = np.minimum(least[:-wide], least[wide:])
            wide *= 2
        if wide < window:
            least = np.minimum(least[:-(window - wide)], least[window - wide:])
        places = (_PLACE - (least & _PLACE)).astype(np.int64) + low
        chosen.append(places[np.append(True, places[1:] != places[:-1])])
    places = np.unique(np.concatenate(chosen)) if len(chosen) > 1 else chosen[0]
    return places, hashes[places]


def likeness(one: np.ndarray, two: np.ndarray) -> float:
    """Jaccard similarity of the distinct hashes of two fingerprints; 1 if both are empty."""
    one, two = np.unique(one), np.unique(two)
    if not len(one) and not len(two):
        return 1.0
    both = np.concatenate([one, two])
    both.sort()
    common = int(np.count_nonzero(both[1:] == both[:-1]))
    return common / (len(both) - common)


def digest(places: np.ndarray, hashes: np.ndarray) -> str:
    """Short form of a fingerprint, equal for equal lists of positions and hashes."""
    return hashlib.sha256(places.astype("<u8").tobytes() + hashes.astype("<u8").tobytes()).hexdigest()


def fingerprints(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, positions, hashes)`` of every document's fingerprint; NULL texts count as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [winnow(code_points(t)) for t in texts_of(batch.column(1)).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([p for p, _ in found], pa.list_(pa.int64())),
                 pa.array([h.view(np.int64) for _, h in found], pa.list_(pa.int64()))],
                names=["id", "positions", "hashes"])

    source = docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").alias("text"))
    return source.mapInArrow(run, f"id {source.schema[0].dataType.simpleString()}, positions array<bigint>, "
                                  "hashes array<bigint>")


_COMPARED = ("id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double, n_chosen bigint")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [part.split()[0] for part in _COMPARED.split(", ")]
    last = None
    for batch in batches:
        rows = []
        for block, ahead, number, text in zip(*(batch.column(i).to_pylist() for i in range(4))):
            points = code_points(text or "")
            places, hashes = winnow(points)
            if last and last[0] == block:
                _, before, old, old_places, old_hashes = last
                half = len(old) // 2
                edited = np.concatenate([old[:len(old) - half], points[:half]])
                new_places, new_hashes = winnow(edited)
                rows.append((before, len(old), hashlib.sha256(edited.tobytes().decode("utf-32-le", "surrogatepass")
                                                              .encode("utf-8", "surrogatepass")).hexdigest(),
                             digest(old_places, old_hashes), digest(new_places, new_hashes),
                             likeness(old_hashes, new_hashes), likeness(old_hashes, hashes), len(old_places)))
            last = None if ahead else (block, number, points, places, hashes)
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=names)


def _constants(numbers: list, of: str) -> Column:
    """An array of numbers as one constant, however many there are."""
    return F.split(F.lit(",".join(map(str, numbers))), ",").cast(f"array<{of}>")


def _in_blocks(keyed: DataFrame, first: list[int]) -> DataFrame:
    """Adds ``bounds``, the ascending numbers ``first``, and ``block``, how many of them are at most ``key``."""
    size = len(first)
    bounds = _constants(first, "bigint")
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(size.bit_length()))])
    block = F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        (at + step <= size) & (F.try_element_at("bounds", at + step) <= F.col("key")), at + step).otherwise(at))
    return keyed.withColumn("bounds", bounds).withColumn("block", block)


def edit_sensitivity(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", blocks: int | None = None) -> DataFrame:
    """How far each document's fingerprint moves when its second half is replaced.

    The edited text has its last half (rounded down) replaced by as many characters from the start of
    the next document by id; the first document follows the last.  Returns one row per document with
    the digests of both fingerprints and their likeness, and its likeness to the next document.

    Neighbours are found in ``blocks`` ranges of ids, by default one for every ``BLOCK_BYTES`` of text: each
    range also gets the first document of the next one, so every text is moved once and no task holds more
    than two texts.  NULL ids sort first; rows that share an id follow each other in the order of their
    texts; NULL texts count as empty.
    """
    docs = docs.select(F.col(f"`{doc_id}`").cast("bigint").alias("id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    if blocks is None:
        blocks = max(LEAST_BLOCKS, ceil((docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / BLOCK_BYTES))
    shares = _constants([i / blocks for i in range(blocks)], "double")
    keyed = docs.withColumn("key", F.coalesce("id", F.lit(-2**63)))
    near = keyed.agg(F.percentile_approx("key", shares, F.lit(20 * blocks))).first()[0]
    if not near:
        return docs.sparkSession.createDataFrame([], _COMPARED)
    # Percentiles of large ids are rounded, so they only cut ranges; a block starts at an id that exists.
    ranges = _in_blocks(keyed.select("key"), sorted(set(near))).groupBy("block").agg(F.min("key").alias("first"))
    first = sorted(row["first"] for row in ranges.collect())
    size = len(first)
    placed = _in_blocks(keyed, first)
    opens = F.try_element_at("bounds", F.col("block")) == F.col("key")
    before = F.when(F.col("block") == 1, size).otherwise(F.col("block") - 1)
    copies = F.when(opens, F.array(F.struct(F.col("block").alias("block"), F.lit(0).alias("ahead")),
                                   F.struct(before.alias("block"), F.lit(1).alias("ahead")))
                    ).otherwise(F.array(F.struct(F.col("block").alias("block"), F.lit(0).alias("ahead"))))
    # Many ranges get a task each; the tasks of few ones are left to adaptive execution.
    tasks = max(size, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))) if size > LEAST_BLOCKS else None
    return (placed.select(F.explode(copies).alias("place"), "id", "text")
            .select("place.block", "place.ahead", "id", "text")
            .repartition(*filter(None, [tasks]), "block").sortWithinPartitions("block", "ahead", "id", "text")
            .mapInArrow(_compare, _COMPARED))
