"""Turn documents into packed token matrices for training.

Each row of a matrix is a sequence of fixed capacity that holds whole segments.  Documents longer
than the capacity are cut into segments without losing a token; segments are placed longest first,
each into the fullest sequence that still has room, which a segment tree over free capacities finds.
"""

from __future__ import annotations

import base64
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import texts_of

#: How the byte-pair encoding splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Documents are packed together in groups of about this many tokens, within their input partition.
GROUP_TOKENS = 4_000_000

#: Encoded words kept at hand by a task.
CACHED_WORDS = 100_000


class Encoder(dict):
    """Encodes texts with a byte-pair vocabulary, word by word, keeping what it has encoded.

    A split between a visible character and the white space after it never changes the encoding, so
    texts are encoded in pieces of white space and the word behind it; a text with white space beyond
    ASCII is encoded in one go.  ``end`` is the id after the
    vocabulary's last; it closes each document.
    """

    _PIECE = re.compile(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")
    _OTHER_SPACE = re.compile(r"[\x85\xa0  -     　]")

    def __init__(self, ranks: bytes):
        import tiktoken

        super().__init__()
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.end = max(table.values()) + 1
        self.kind = np.dtype("<u2" if self.end < 1 << 16 else "<u4")
        self.encoding = tiktoken.Encoding("documents", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids = np.array(self.encoding.encode_ordinary(word), self.kind).tobytes()
        if len(word) < 64:
            self[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        words = [text] if self._OTHER_SPACE.search(text) else self._PIECE.findall(text)
        return np.frombuffer(b"".join(map(self.__getitem__, words)), self.kind)


class FreeCapacities:
    """Segment tree over free capacities 0 to ``capacity``: a node counts the sequences below it."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.sequences: dict[int, list[int]] = defaultdict(list)

    def add(self, free: int, sequence: int) -> None:
        self.sequences[free].append(sequence)
        self._change(free, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the free capacity and number of the fullest sequence with room."""
        node = self.leaves + length
        while not self.count[node]:
            while node & 1:  # a right child: go on from its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        free = node - self.leaves
        self._change(free, -1)
        return free, self.sequences[free].pop()

    def _change(self, free: int, by: int) -> None:
        node = self.leaves + free
        while node:
            self.count[node] += by
            node >>= 1


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Segments of each sequence: longest first, each into the fullest sequence with room for it."""
    free, sequences = FreeCapacities(capacity), []
    for segment in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[segment])
        room, sequence = free.take(length) or (capacity, len(sequences))
        if sequence == len(sequences):
            sequences.append([])
        sequences[sequence].append(segment)
        if room > length:
            free.add(room - length, sequence)
    return sequences


_PACKED = ("partition int, sequence bigint, n_tokens int, input_ids binary, position_ids binary, "
           "cu_seqlens array<int>, doc_ids array<bigint>, doc_offsets array<bigint>")


def _pack(docs: list[tuple[int | None, np.ndarray]], capacity: int, end: int) -> Iterator[tuple]:
    """Packed rows of one group of encoded documents."""
    cuts = [(doc, low) for doc, (_, ids) in enumerate(docs) for low in range(0, len(ids), capacity)]
    lengths = np.array([min(capacity, len(docs[doc][1]) - low) for doc, low in cuts])
    for segments in best_fit_decreasing(lengths, capacity):
        own = lengths[segments]
        ends = np.append(0, np.cumsum(own))
        kind = docs[0][1].dtype
        ids, places = np.full(capacity, end, kind), np.zeros(capacity, "<u4")
        for segment, low, high in zip(segments, ends, ends[1:]):
            doc, start = cuts[segment]
            ids[low:high] = docs[doc][1][start:start + high - low]
            places[low:high] = np.arange(high - low)
        yield (int(ends[-1]), ids.tobytes(), places.astype("<u2" if capacity <= 1 << 16 else "<u4").tobytes(),
               ends.tolist(), [docs[cuts[s][0]][0] for s in segments], [cuts[s][1] for s in segments])


def _pack_partition(batches: Iterator[pa.RecordBatch], ranks, capacity: int) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    encoder, partition = Encoder(ranks.value), TaskContext.get().partitionId()
    group, held, made = [], 0, 0

    def packed() -> pa.RecordBatch:
        nonlocal made
        rows = list(_pack(group, capacity, encoder.end))
        made += len(rows)
        columns = [[partition] * len(rows), range(made - len(rows), made), *zip(*rows)]
        types = [pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.int32()),
                 pa.list_(pa.int64()), pa.list_(pa.int64())]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                          names=[part.split()[0] for part in _PACKED.split(", ")])

    for batch in batches:
        for number, text in zip(batch.column(0).to_pylist(), texts_of(batch.column(1))):
            ids = np.append(encoder.encode(text.as_py()), encoder.kind.type(encoder.end))
            group.append((number, ids))
            held += len(ids)
            if held >= GROUP_TOKENS:
                yield packed()
                group, held = [], 0
    if group:
        yield packed()


def pack_documents(docs: DataFrame, vocabulary: str, *, doc_id: str = "doc_id", text: str = "text",
                   capacity: int = 4096) -> DataFrame:
    """All documents as packed sequences of ``capacity`` tokens, one row per sequence.

    ``vocabulary`` is the path of a byte-pair rank file on the driver.  Every document is encoded
    whole and closed by an end token (the id after the vocabulary's last).  Columns:

    - ``partition``, ``sequence``: the row's place; together they are unique.
    - ``input_ids``: little-endian ids, 2 bytes each (4 for vocabularies beyond 65,535), padded with
      the end token after ``n_tokens``.  Rows stack into a matrix.
    - ``position_ids``: little-endian, 2 bytes (4 beyond a capacity of 65,536); restarts at 0 with
      each segment.
    - ``cu_seqlens``: where segments begin, and the last one's end.
    - ``doc_ids``, ``doc_offsets``: the document of each segment and the segment's first token in it.

    NULL and empty texts become a lone end token.  Rows with NULL or repeated ids are packed like any
    other.  Documents are packed where they are read, so nothing is shuffled.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Path(vocabulary).read_bytes())
    source = docs.select(F.col(f"`{doc_id}`").cast("bigint").alias("id"), F.col(f"`{text}`").alias("text"))
    return source.mapInArrow(partial(_pack_partition, ranks=shared, capacity=capacity), _PACKED)
