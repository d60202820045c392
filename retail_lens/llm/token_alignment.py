"""Align the tokens of two tokenizers over the same texts.

Both tokenizers cut the bytes of a text into tokens.  Where tokens of both end together, the text falls
into groups; inside a group, tokens that share bytes are linked.  How often two ids are linked in the
whole corpus tells how well one stands for the other.

Most groups hold one token of each side with the same bytes.  The second id then follows from the first
by a fixed map, so these groups are counted in one vector over the first vocabulary.  Only the links of
other groups are counted pair by pair in a shuffle.  When counts are read back, the map's pairs and the
most frequent others come from bounded arrays, and the many rare pairs are joined.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import append_columns, list_array
from .packing import SPLIT
from .work_tables import WorkTables

#: Characters that are encoded at a time.
SLICE_CHARS = 1 << 16

#: Most frequent pairs whose counts every task holds; no other pair has more than this fraction of all links.
FREQUENT_PAIRS = 1 << 16

#: Bits of an id: a pair is the first id above the second, and has room for a text's number above it.
ID_BITS = 24

#: Neither tokenizer merges across a single space between such characters, so texts can be cut there.
_CUT = re.compile(r"(?<=[a-z0-9.,]) (?=[A-Za-z0-9])")


def byte_letters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if it is visible, else one from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


class Tokenizers:
    """A byte-level byte-pair tokenizer (the first) and one of word pieces with byte fallback (the second)."""

    def __init__(self, first: bytes, second: bytes):
        import sentencepiece
        import tiktoken

        model, letters = json.loads(first), byte_letters()
        special = {t["content"]: t["id"] for t in model.get("added_tokens", [])}
        ranks = {bytes(letters[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
        self.first = tiktoken.Encoding("first", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=second)
        self.first_bytes = [b""] * (max([*ranks.values(), *special.values()]) + 1)
        for token, i in ranks.items():
            self.first_bytes[i] = token
        piece, size = self.second.id_to_piece, self.second.vocab_size()
        self.second_bytes = [bytes([int(piece(i)[3:5], 16)]) if self.second.is_byte(i) else
                             piece(i).replace("▁", " ").encode() for i in range(size)]
        plain = [i for i in range(size) if not (self.second.is_control(i) or self.second.is_unknown(i))]
        ids = {self.second_bytes[i]: i for i in sorted(plain, key=lambda i: (not self.second.is_byte(i), -i))}
        #: The second id with the same bytes as each first id, or -1.
        self.same = np.array([ids.get(token, -1) for token in self.first_bytes])
        self.lengths = [np.array([len(t) for t in tokens]) for tokens in (self.first_bytes, self.second_bytes)]
        ends = [(",", "|"), (",", ";")]
        self.written = [f"{i}{end}".encode() for tokens, pair in zip((self.first_bytes, self.second_bytes), ends)
                        for i in range(len(tokens)) for end in pair]

    def encode(self, text: str) -> tuple[list[int], list[int]] | None:
        """Ids of a text with a space before it, or None if a tokenizer does not keep its bytes."""
        one, two, whole = self.first.encode_ordinary(" " + text), self.second.encode(text), (" " + text).encode()
        kept = all(b"".join(map(tokens.__getitem__, ids)) == whole for tokens, ids in
                   ((self.first_bytes, one), (self.second_bytes, two)))
        return (one, two) if kept else None


def _slices(text: str) -> Iterator[str]:
    low = 0
    while len(text) - low > SLICE_CHARS and (cut := _CUT.search(text, low + SLICE_CHARS)):
        yield text[low:cut.start()]
        low = cut.end()
    yield text[low:]


class Alignment:
    """Aligns one run of texts after the other."""

    def __init__(self, tokenizers: Tokenizers):
        self.tokenizers = tokenizers

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        """Per text: tokens of both sides, groups, links, a digest, and its distinct regular ids and other pairs."""
        size = len(texts)
        self.totals = np.zeros((4, size), np.int64)
        self.digests = [None] * size
        self.regular, self.pairs = [], []
        held, chars = [], 0
        for i, text in enumerate(texts):
            for part in _slices(text.as_py()) if len(text.as_py()) else ():
                ids = self.tokenizers.encode(part)
                held.append((i, ids))
                chars += len(part)
                if chars >= SLICE_CHARS:
                    self._align(held)
                    held, chars = [], 0
        self._align(held)
        lost = np.array([d is False for d in self.digests], bool)
        self.totals[:, lost] = 0
        digests = [d.hexdigest() if d else "" for d in self.digests]
        return [*(pa.array(t) for t in self.totals), pa.array(digests, pa.string()),
                *self._distinct(self.regular, lost), *self._distinct(self.pairs, lost)]

    @staticmethod
    def _distinct(parts: list[tuple[np.ndarray, np.ndarray]], lost: np.ndarray) -> list[pa.Array]:
        """Per text, the distinct values below the text's number in the keys of ``(keys, counts)``, and their counts."""
        key, count = (np.concatenate([np.empty(0, np.int64), *column]) for column in (zip(*parts) if parts else ((), ())))
        order = np.argsort(key, kind="stable")  # nearly sorted: only texts of several slices need merging
        order = order[~lost[key[order] >> 2 * ID_BITS]]
        key, count = key[order], count[order]
        new = np.flatnonzero(np.append(True, key[1:] != key[:-1])[:len(key)])
        sizes = np.bincount(key[new] >> 2 * ID_BITS, minlength=len(lost))
        return [list_array(key[new] & (1 << 2 * ID_BITS) - 1, sizes),
                list_array(np.add.reduceat(count, new) if len(new) else count, sizes)]

    def _align(self, held: list[tuple[int, tuple[list[int], list[int]] | None]]) -> None:
        """Align slices of texts, adding to the results of their texts."""
        for i, ids in held:
            if ids is None:
                self.digests[i] = False
        held = [(i, ids) for i, ids in held if self.digests[i] is not False]
        if not held:
            return
        sides = [np.fromiter(chain.from_iterable(ids[side] for _, ids in held), np.int64) for side in (0, 1)]
        owner = np.array([i for i, _ in held])
        text = np.repeat(owner, [len(ids[0]) for _, ids in held])
        ends = [np.cumsum(lengths[ids]) for lengths, ids in zip(self.tokenizers.lengths, sides)]
        closes = [own[np.searchsorted(own, other)] == other for other, own in (ends, ends[::-1])]
        group = [np.append(0, np.cumsum(c)[:-1]) for c in closes]
        sizes = [np.bincount(g) for g in group]
        first = np.append(0, np.cumsum(sizes[0])[:-1])
        self.totals[0] += np.bincount(text, minlength=len(self.digests))
        np.add.at(self.totals[1], owner, [len(ids[1]) for _, ids in held])
        self.totals[2] += np.bincount(text[first], minlength=len(self.digests))

        shared = np.union1d(*ends)  # two tokens share bytes in just one stretch between such places
        left, right = (np.searchsorted(own, shared) for own in ends)
        one, two = sides[0][left], sides[1][right]
        self.totals[3] += np.bincount(text[left], minlength=len(self.digests))
        alone = (sizes[0] == 1) & (sizes[1] == 1)
        regular = alone[group[0][left]] & (self.tokenizers.same[one] == two)
        for found, chosen, value in ((self.regular, regular, one), (self.pairs, ~regular, one << ID_BITS | two)):
            found.append(np.unique(text[left[chosen]] << 2 * ID_BITS | value[chosen], return_counts=True))

        written = np.empty(len(sides[0]) + len(sides[1]), np.int64)
        written[np.arange(len(sides[0])) + (np.cumsum(sizes[1]) - sizes[1])[group[0]]] = 2 * sides[0] + closes[0]
        written[np.arange(len(sides[1])) + np.cumsum(sizes[0])[group[1]]] = (
            2 * (sides[1] + len(self.tokenizers.first_bytes)) + closes[1])
        low, names = 0, self.tokenizers.written
        written = written.tolist()
        for i, (one, two) in held:
            high = low + len(one) + len(two)
            line = b"".join(map(names.__getitem__, written[low:high]))[:-1]
            if self.digests[i] is None:
                self.digests[i] = hashlib.sha256(line)
            else:
                self.digests[i].update(b";" + line)
            low = high


_ALIGNED = ("n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
            "regular array<bigint>, regular_n array<bigint>, pairs array<bigint>, pairs_n array<bigint>")


def _count_regular(batches: Iterator[pa.RecordBatch], same: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sum a partition's regular groups in one vector over the first vocabulary, and hand on its pairs."""
    counts = np.zeros(len(same), np.int64)
    for batch in batches:
        np.add.at(counts, np.asarray(batch.column(0).flatten()), np.asarray(batch.column(1).flatten()))
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used << ID_BITS | same[used]), pa.array(counts[used])], names=["pair", "n"])


class PairCounts:
    """Corpus-wide counts of the map's pairs, by first id, and of the most frequent others, in order."""

    def __init__(self, rows: pa.Table, same: np.ndarray):
        rows = rows.sort_by("pair")
        self.pairs, self.counts = np.asarray(rows["pair"]), np.asarray(rows["n"])
        self.best = np.asarray(rows["best"])
        self.of_first = self.find(np.arange(len(same)) << ID_BITS | np.maximum(same, 0))[0]

    def find(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of each pair, and whether it is known."""
        if not len(self.pairs):
            return np.zeros(len(pairs), np.int64), np.zeros(len(pairs), bool)
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return at, self.pairs[at] == pairs

    def add_up(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per row: links with the highest count of their second id, the sum of counts, and the pairs left over."""
        for batch in batches:
            size, best, total = batch.num_rows, np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)

            def add(row: np.ndarray, at: np.ndarray, n: np.ndarray) -> None:
                np.add.at(best, row, np.where(self.best[at], n, 0))
                np.add.at(total, row, self.counts[at] * n)

            lists = [(np.repeat(np.arange(size), np.asarray(batch.column(i).value_lengths())),
                      np.asarray(batch.column(i).flatten()), np.asarray(batch.column(i + 1).flatten())) for i in (1, 3)]
            row, ids, n = lists[0]
            add(row, self.of_first[ids], n)
            row, pairs, n = lists[1]
            at, known = self.find(pairs)
            add(row[known], at[known], n[known])
            left = np.bincount(row[~known], minlength=size)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(best), pa.array(total), list_array(pairs[~known], left), list_array(n[~known], left)],
                names=["row", "n_best", "count_sum", "pairs", "pairs_n"])


def align_tokens(docs: DataFrame, first: str, second: str, keep: list[str], *, text: str = "text") -> DataFrame:
    """The ``keep`` columns of every document with how its tokens align.

    ``first`` and ``second`` are paths, on the driver, of a byte-level vocabulary (JSON) and of a piece model.
    Both see the text with a space before it.  Columns: ``n_a`` and ``n_b`` (tokens), ``n_groups``,
    ``n_links``, ``n_best`` (links whose pair is the most frequent of its second id, ties included),
    ``count_sum`` (corpus-wide counts of the pairs, over all links) and ``groups_sha256`` (digest of the ids:
    groups are parted by ``;``, sides by ``|``, ids by ``,``).

    NULL and empty texts have no tokens, zeros and an empty digest, as have texts whose bytes a tokenizer
    changes.  Repeated rows keep a row each and all count.  Kept columns with the name of a new one give way.
    """
    spark, tables = docs.sparkSession, WorkTables(docs.sparkSession, "align_tokens")
    files = spark.sparkContext.broadcast((Path(first).read_bytes(), Path(second).read_bytes()))
    same = Tokenizers(*files.value).same
    loaded = []

    def align(texts: pa.Array) -> list[pa.Array]:
        if not loaded:
            loaded.append(Alignment(Tokenizers(*files.value)))
        return loaded[0](texts)

    results = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    keep = [c for c in keep if c.lower() not in results]
    names = {c: f"__doc_{i}" for i, c in enumerate(keep)}
    source = docs.select(*[F.col(f"`{c}`").alias(name) for c, name in names.items()], F.col(f"`{text}`").alias("__text"))
    aligned = append_columns(source, "__text", list(names.values()), _ALIGNED, align)
    aligned = tables.save("aligned", aligned.withColumn("row", F.monotonically_increasing_id()))

    regular = aligned.select("regular", "regular_n").mapInArrow(lambda rows: _count_regular(rows, same), "pair bigint, n bigint")
    links = F.explode(F.arrays_zip(F.col("pairs").alias("pair"), F.col("pairs_n").alias("n")))
    counts = regular.union(aligned.select(links.alias("link")).select("link.pair", "link.n")).groupBy("pair").agg(F.sum("n").alias("n"))
    counts = tables.save("counts", counts)
    second_id = F.col("pair").bitwiseAND(F.lit((1 << ID_BITS) - 1))
    highest = counts.groupBy(second_id.alias("second")).agg(F.max("n").alias("highest"))  # at most one row per id
    counts = (counts.join(F.broadcast(highest), second_id == F.col("second"))
              .select("pair", "n", (F.col("n") == F.col("highest")).alias("best")))

    mapped = spark.createDataFrame([(int(a) << ID_BITS | int(b),) for a, b in enumerate(same) if b >= 0], "pair bigint")
    known = counts.join(F.broadcast(mapped), "pair").union(counts.orderBy(F.desc("n"), "pair").limit(FREQUENT_PAIRS)).distinct()
    known = spark.sparkContext.broadcast(PairCounts(known.toArrow(), same))
    summed = tables.save("summed", aligned.select("row", "regular", "regular_n", "pairs", "pairs_n").mapInArrow(
        lambda rows: known.value.add_up(rows),
        "row bigint, n_best bigint, count_sum bigint, pairs array<bigint>, pairs_n array<bigint>"))

    rare = (summed.select("row", links.alias("link")).select("row", "link.pair", F.col("link.n").alias("links")).join(counts, "pair")
            .select("row", F.when(F.col("best"), F.col("links")).otherwise(0).alias("n_best"), (F.col("n") * F.col("links")).alias("count_sum")))
    sums = (summed.select("row", "n_best", "count_sum").union(rare).groupBy("row")
            .agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    return aligned.join(sums, "row").select(*[F.col(name).alias(c) for c, name in names.items()], *results)
