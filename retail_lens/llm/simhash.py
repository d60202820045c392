"""Near-identical documents by similarity hashes of 64 bits.

Each bit of a document's fingerprint is the majority vote of its word shingles' hashes, so texts that
share most shingles differ in few bits.  Fingerprints that differ in at most ``MOST_BITS`` bits are
linked.

Two such fingerprints agree on all bytes but at most two, so each fingerprint is filed once per choice
of the bytes to leave out.  What meets under one key can only differ in those two bytes: never more than
65,536 fingerprints, however many documents there are.  Their Hamming distances to fixed reference
fingerprints form a table.  No distance can change by more than the two fingerprints differ, so pairs
whose rows in the table are further apart in any column are discarded; the others are verified.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import append_columns, offsets_of
from .components import connected_components
from .words import mix
from .work_tables import WorkTables, join_with_frequent

#: Fingerprints are linked if they differ in at most so many bits.  Keys leave out as many bytes.
MOST_BITS = 2

#: Reference fingerprints, spread over the whole space.
REFERENCES = mix(np.arange(1, 17, dtype=np.uint64))

#: Seed of the shingle hashes.
SEED = 42

#: Bytes of a text that are split into words at a time.
SLICE_BYTES = 1 << 20

_BLANK = re.compile(rb"[ \t-\r]")


def shingle_hashes(text: bytes, length: int) -> Iterator[np.ndarray]:
    """XXH64 of every ``length``-word shingle of a text, slice by slice, repeats included.

    Words are separated by ASCII white space and joined by one space, with A-Z in lower case.  A text of
    fewer words is one shingle; one without words has none.
    """
    words: list[bytes] = []
    low, some = 0, False
    while low < len(text):
        gap = _BLANK.search(text, low + SLICE_BYTES)
        high = gap.start() if gap else len(text)
        words += text[low:high].lower().split()
        low = high
        if len(words) >= length:
            joined = b" ".join(words)
            ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
            starts = np.append(0, ends[:-1] + 1)[:len(words) - length + 1]
            digest = partial(xxhash.xxh64_intdigest, seed=SEED)
            yield np.array([digest(joined[a:b]) for a, b in zip(starts.tolist(), ends[length - 1:].tolist())], np.uint64)
            words, some = words[len(words) - length + 1:], True
    if words and not some:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(words), seed=SEED)], np.uint64)


def fingerprint(text: bytes, length: int) -> int:
    """A bit is 1 if it is set in more than half of the shingle hashes; 0 for a text without words."""
    votes, total = np.zeros(64, np.int64), 0
    for hashes in shingle_hashes(text, length):
        for i in range(0, len(hashes), 1 << 14):
            part = hashes[i:i + (1 << 14)]
            votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(2 * votes > total, bitorder="little").view(np.uint64)[0])


def _fingerprints(texts: pa.Array, length: int) -> list[pa.Array]:
    ends, data = offsets_of(texts).tolist(), texts.buffers()[2]
    found = [fingerprint(data[a:b].to_pybytes() if b > a else b"", length) for a, b in zip(ends, ends[1:])]
    return [pa.array(np.array(found, np.uint64).view(np.int64))]


def near_pairs(group: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of all pairs within a group that differ in at most ``MOST_BITS`` bits.

    ``group`` numbers the groups.  Ordered by the distance to the first reference, the possible partners
    of a fingerprint follow it, and the search ends with the first that is too far away there.
    """
    table = np.bitwise_count(prints[:, None] ^ REFERENCES).astype(np.int8)
    order = np.lexsort((table[:, 0], group))
    group, prints, table = group[order], prints[order], table[order]
    left, right = [], []
    open_ended, step = np.arange(len(prints)), 1
    while len(open_ended := open_ended[open_ended + step < len(prints)]):
        other = open_ended + step
        close = (group[open_ended] == group[other]) & (table[other, 0] - table[open_ended, 0] <= MOST_BITS)
        open_ended = a = open_ended[close]
        for column in range(1, len(REFERENCES)):
            a = a[np.abs(table[a + step, column] - table[a, column]) <= MOST_BITS]
        a = a[np.bitwise_count(prints[a] ^ prints[a + step]) <= MOST_BITS]
        left.append(order[a])
        right.append(order[a + step])
        step += 1
    none = np.empty(0, np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Linked fingerprints ``(a, b)`` within runs of rows ``(part, rest, fingerprint)`` with equal part and rest."""
    held = np.empty((3, 0), np.int64)

    def links(rows: np.ndarray) -> pa.RecordBatch:
        new = (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)
        a, b = near_pairs(np.append(0, np.cumsum(new)), rows[2].view(np.uint64))
        return pa.RecordBatch.from_arrays([pa.array(rows[2, a]), pa.array(rows[2, b])], names=["a", "b"])

    for batch in batches:
        if batch.num_rows:
            rows = np.concatenate([held, np.stack([np.asarray(c) for c in batch.columns])], axis=1)
            last = np.flatnonzero((rows[:2] != rows[:2, -1:]).any(axis=0)).max(initial=-1) + 1
            held = rows[:, last:]
            if last:
                yield links(np.ascontiguousarray(rows[:, :last]))
    if held.shape[1]:
        yield links(np.ascontiguousarray(held))


def near_fingerprints(distinct: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of the distinct ``fingerprint`` values that are linked; a pair may come more than once."""
    left_out = [sum(0xFF << 8 * byte for byte in some) for some in combinations(range(8), MOST_BITS)]
    masks = (~np.array(left_out, np.uint64)).view(np.int64).tolist()
    filed = distinct.select(F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in masks]))
                            .alias("part", "rest"), "fingerprint")
    return (filed.select(F.col("part").cast("bigint").alias("part"), "rest", "fingerprint")
            .repartition("part", "rest").sortWithinPartitions("part", "rest")
            .mapInArrow(_compare, "a bigint, b bigint"))


def simhash_groups(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", length: int = 3) -> DataFrame:
    """Groups of documents connected by links between their fingerprints.

    Returns ``(id, fingerprint, component_id)``, one row per document: its id, its fingerprint as a
    signed number, and the smallest id that links lead to, its own included.  Ids are integers.

    NULL and empty texts have the fingerprint 0, which is linked like any other.  A row with a NULL id
    is linked with nothing and has a NULL component.  Rows that share an id are told apart by their
    fingerprints: each belongs where its own fingerprint does.
    """
    tables = WorkTables(docs.sparkSession, "simhash_groups")
    docs = docs.select(F.col(f"`{doc_id}`").cast("bigint").alias("id"), F.col(f"`{text}`").alias("text"))
    rows = tables.save("rows", append_columns(docs, "text", ["id"], "fingerprint bigint", partial(_fingerprints, length=length)))
    known = rows.where("id is not null")
    distinct = tables.save("distinct", known.groupBy("fingerprint").agg(F.min("id").alias("first"), F.count("*").alias("n")))

    links = tables.save("links", near_fingerprints(distinct))
    groups = connected_components(links, tables, "groups").withColumnRenamed("node", "fingerprint")
    members = tables.save("members", groups.join(distinct, "fingerprint"))
    smallest = members.groupBy("component").agg(F.min("first").alias("component_id"), F.count("*").alias("n"))
    labels = join_with_frequent(members.select("fingerprint", "component"), tables.save("smallest", smallest), "component", "n")
    classes = tables.save("classes", distinct.join(labels.select("fingerprint", "component_id"), "fingerprint", "left").select(
        "fingerprint", "n", F.coalesce("component_id", "first").alias("component_id")))
    return join_with_frequent(known, classes, "fingerprint", "n").select("id", "fingerprint", "component_id").union(
        rows.where("id is null").select("id", "fingerprint", F.lit(None).cast("bigint")))
