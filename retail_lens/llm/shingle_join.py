"""Exact Jaccard self-join of documents on their word shingles.

Finding candidates.  Documents are filed under keys, and only documents that share a key can be linked.
For a similarity of 0.9 or more, keys miss nothing: two such sets differ in few elements, so cutting
the hash space into more parts than they can differ leaves a part in which they are equal.  The number
of parts follows from the set's size band.  Below 0.9 such parts would hold too few shingles to tell
documents apart; there a key joins several minimum hashes, and the number of keys makes the chance
that two similar enough sets share none less than one in a million.  Documents connected through
shared keys form a cluster.

Comparing them.  A cluster's documents are compared in tiles of bounded size.  Within a tile they are
sorted by size, so the possible partners of a document are the band of slightly larger ones; hashed
bitmaps bound each overlap from above by a bit count; pairs that remain are settled by intersecting
the sorted shingle arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .batches import append_columns, list_array, pieces, texts_of
from .components import connected_components
from .words import NOT_BLANK, mix, shingles, split_words
from .work_tables import WorkTables, broadcast_if_small

#: Growth of set sizes from one size band to the next.
BAND_RATIO = 1.5

#: Lowest percentage at which sets are filed by parts.
PARTS_FROM = 90

#: Minimum hashes in a key and number of keys below that.  At a Jaccard similarity of 0.8 a key is
#: shared with a chance of 0.33, so 40 of them all differ with a chance of 1 in 8 million.
HASHES, KEYS = 5, 40

#: Most documents and shingles in a block of a cluster; a tile compares one or two blocks.
BLOCK_DOCS, BLOCK_SHINGLES = 2048, 2_000_000

_LOW = np.uint64(32)


def band_edges(limit: int = 1 << 40) -> np.ndarray:
    """Smallest set size of each size band."""
    edges = [1]
    while edges[-1] < limit:
        edges.append(max(edges[-1] + 1, int(edges[-1] * BAND_RATIO)))
    return np.array(edges)


def spare_parts(differ: np.ndarray) -> np.ndarray:
    """Parts that hold at most one shingle say little; so many of them are made up for by extra parts."""
    return np.minimum(differ, 2 + differ // 25)


def hash_keys(values: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each set, and the set of each key, from its smallest elements under several hashes."""
    full = np.flatnonzero(sizes)
    if not len(full):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    first = (np.cumsum(sizes) - sizes)[full]
    factors = mix(np.arange(1, HASHES * KEYS + 1, dtype=np.uint64)) | np.uint64(1)
    keys = []
    for number in range(KEYS):
        key = np.full(len(full), number, np.uint64)
        for factor in factors[number * HASHES:(number + 1) * HASHES]:
            key = mix(key + np.minimum.reduceat(values * factor, first))
        keys.append(key)
    return np.concatenate(keys), np.tile(full, KEYS)


def part_keys(values: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each set, and the set of each key; sets of Jaccard >= percent/100 share at least one.

    ``values`` holds the sorted elements of all sets one after another.  A set is filed in its own
    size band and in lower bands that can hold a partner.
    """
    edges = band_edges()
    first = np.cumsum(sizes) - sizes
    full = np.flatnonzero(sizes)
    least = -(-sizes[full] * percent // 100)
    top = np.searchsorted(edges, sizes[full], "right") - 1
    low = np.searchsorted(edges, least, "right") - 1
    keys, owners = [], []
    for down in range(int((top - low).max(initial=0)) + 1):
        chosen = top - down >= low
        row, band = full[chosen], (top - down)[chosen]
        differ = (100 - percent) * (edges[band + 1] - 1) // percent
        parts = differ + 1 + spare_parts(differ)
        at = np.repeat(first[row] - np.cumsum(sizes[row]) + sizes[row], sizes[row]) + np.arange(sizes[row].sum())
        own = values[at]
        start = np.cumsum(parts) - parts
        part = (((own >> _LOW) * np.repeat(parts, sizes[row]).astype(np.uint64)) >> _LOW).astype(np.int64)
        part += np.repeat(start, sizes[row])
        counts = np.bincount(part, minlength=parts.sum())
        ends = np.append(0, np.cumsum(counts))
        sums = np.append(np.uint64(0), np.cumsum(mix(own), dtype=np.uint64))
        number = np.arange(parts.sum()) - np.repeat(start, parts)
        label = (np.repeat(band, parts) * (1 << 40) + number).astype(np.uint64)
        owner = np.repeat(np.arange(len(row)), parts)
        poor = counts <= 1
        spare = np.bincount(owner[poor], minlength=len(row)) <= spare_parts(differ)
        use = ~(poor & spare[owner])
        keys.append(mix(sums[ends[1:]] - sums[ends[:-1]] + mix(label))[use])
        owners.append(row[owner[use]])
    return (np.concatenate(keys), np.concatenate(owners)) if keys else (np.empty(0, np.uint64), np.empty(0, np.int64))


_FILED = "kind int, a bigint, b bigint, c bigint, n bigint"


def _file(batches: Iterator[pa.RecordBatch], length: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Rows of three kinds for a run of documents ``(id, text)``.

    0: id, two hashes of the shingle set and its size.  Documents of the batch that share keys form a
    group, named for its smallest id.  2: that id and another of the group.  1: key and the group filed
    under it.  So a key that many copies share leaves each batch once.
    """
    def rows(kind: int, *columns: np.ndarray) -> pa.RecordBatch:
        full = [pa.array(np.full(len(columns[0]), kind, np.int32))]
        full += [pa.array(c if c.dtype == np.int64 else c.view(np.int64)) for c in columns]
        full += [pa.nulls(len(columns[0]), pa.int64())] * (5 - len(full))
        return pa.RecordBatch.from_arrays(full, names=["kind", "a", "b", "c", "n"])

    for batch in batches:
        ids, texts = batch.column(0), texts_of(batch.column(1))
        keys, owners = [], []
        for low, high in pieces(texts):
            values, sizes = shingles(split_words(texts.slice(low, high - low), NOT_BLANK), length)
            ends = np.append(0, np.cumsum(sizes))
            totals = [np.append(np.uint64(0), np.cumsum(x, dtype=np.uint64)) for x in (mix(values), mix(~values))]
            one, two = (t[ends[1:]] - t[ends[:-1]] for t in totals)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.zeros(high - low, np.int32)), ids.slice(low, high - low),
                 pa.array(one.view(np.int64)), pa.array(two.view(np.int64)), pa.array(sizes)],
                names=["kind", "a", "b", "c", "n"])
            key, owner = part_keys(values, sizes, percent) if percent >= PARTS_FROM else hash_keys(values, sizes)
            keys.append(key)
            owners.append(owner + low)
        if not keys:
            continue
        known = np.asarray(ids.is_valid())
        number = np.asarray(ids.fill_null(0))
        key, owner = np.concatenate(keys), np.concatenate(owners)
        key, node = key[known[owner]], number[owner[known[owner]]]
        order = np.lexsort((node, key))
        key, node = key[order], node[order]
        new = np.ones(len(key), bool)
        new[1:] = key[1:] != key[:-1]
        leader = node[new][np.cumsum(new) - 1]
        nodes, groups = _local_groups(leader[leader != node], node[leader != node])
        if len(nodes):
            at = np.minimum(np.searchsorted(nodes, node), len(nodes) - 1)
            node = np.where(nodes[at] == node, groups[at], node)
        yield rows(1, key[new], node[new])
        yield rows(2, groups[nodes != groups], nodes[nodes != groups])


def _local_groups(one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of the edges, in ascending order, and the smallest node connected with each."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        while (above := parent.setdefault(node, node)) != node:
            parent[node] = node = parent[above]
        return node

    for a, b in np.unique(np.stack([one, two]), axis=1).T.tolist():
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    nodes = sorted(parent)
    return np.array(nodes, np.int64), np.array([root(n) for n in nodes], np.int64)


def _bitmaps(values: np.ndarray, owner: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A hashed bitmap of each set, about two bits per element of a middling set."""
    bits = 1 << int(np.clip(2 * np.median(sizes), 64, 4096)).bit_length()
    marked = np.zeros((len(sizes), bits), bool)
    marked[owner, (values & np.uint64(bits - 1)).astype(np.int64)] = True
    return np.packbits(marked, axis=1).view(np.uint64)


def link_tile(sizes: np.ndarray, values: np.ndarray, side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets of a tile which similar pairs connect.

    ``side`` is 0 or 1; if both occur, only pairs across are compared.  Pairs that are already
    connected are skipped, so there are fewer links than sets.
    """
    order = np.argsort(sizes, kind="stable")
    first = np.cumsum(sizes) - sizes
    sets = [values[first[i]:first[i] + sizes[i]] for i in order]
    bitmaps = _bitmaps(values, np.repeat(np.arange(len(sizes)), sizes), sizes)[order]
    sizes, side = sizes[order], side[order]
    across = side.any() and not side.all()
    group, links = np.arange(len(sizes)), []
    for i in range(len(sizes) - 1):
        end = np.searchsorted(sizes, sizes[i] * 100 // percent, "right")
        near = i + 1 + np.flatnonzero(group[i + 1:end] != group[i])
        if across:
            near = near[side[near] != side[i]]
        if not len(near):
            continue
        apart = np.bitwise_count(bitmaps[near] ^ bitmaps[i]).sum(axis=1, dtype=np.int64)
        both = sizes[near] + sizes[i]
        most = (both - apart) // 2
        possible = 100 * most >= percent * (both - most)
        near, both, apart = near[possible], both[possible], apart[possible]
        for k in np.argsort(apart, kind="stable"):
            j = near[k]
            if group[i] == group[j]:
                continue
            at = np.minimum(np.searchsorted(sets[j], sets[i]), len(sets[j]) - 1)
            common = np.count_nonzero(sets[j][at] == sets[i])
            if 100 * common >= percent * (both[k] - common):
                group[group == group[j]] = group[i]
                links.append((int(order[i]), int(order[j])))
    return links


def _link(table: pa.Table, percent: int) -> pa.Table:
    ids, block = np.asarray(table["id"]), np.asarray(table["block"])
    sets = table["shingles"].combine_chunks()
    sizes = np.asarray(sets.value_lengths()).astype(np.int64)
    values = np.asarray(sets.flatten()).view(np.uint64)
    links = link_tile(sizes, values, (block != block.min()).astype(int), percent)
    pairs = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})


def _sets(texts: pa.Array, length: int) -> list[pa.Array]:
    values, sizes = shingles(split_words(texts, NOT_BLANK), length)
    return [list_array(values.view(np.int64), sizes)]


def similar_groups(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", length: int = 5,
                   percent: int = 80) -> DataFrame:
    """Groups of documents connected by links of Jaccard similarity >= ``percent`` / 100.

    Returns ``(id, n_shingles, component_id)``, one row per document: its id, the number of its
    distinct ``length``-word shingles, and the smallest id that links lead to, its own included.
    Words are separated by ASCII white space, with A-Z in lower case; a text of fewer words is one
    shingle.  Ids are integers.

    NULL and empty texts have no shingles and no links.  A row with a NULL id is linked with nothing
    and has a NULL component.  Rows that share an id are one document with several texts: each gets
    its own count, and links of any of them hold for all.
    """
    tables = WorkTables(docs.sparkSession, "similar_groups")
    docs = docs.select(F.col(f"`{doc_id}`").cast("bigint").alias("id"), F.col(f"`{text}`").alias("text"))
    filed = tables.save("filed", docs.mapInArrow(partial(_file, length=length, percent=percent), _FILED))
    rows = filed.where("kind = 0").select(F.col("a").alias("id"), "b", "c", "n")

    shared = (filed.where("kind = 1").select(F.min("b").over(Window.partitionBy("a")).alias("a"), "b")
              .where("a <> b").distinct())
    near = shared.union(filed.where("kind = 2").select("a", "b").where("a <> b"))
    clusters = connected_components(near, tables, "clusters")

    members = tables.save("members", rows.where("n > 0").join(clusters.withColumnRenamed("node", "id"), "id"))
    distinct = tables.save("distinct", members.groupBy("component", "b", "c", "n").agg(F.min("id").alias("first")))
    copies = (members.join(distinct, ["component", "b", "c", "n"]).select(F.col("first").alias("a"), F.col("id").alias("b")))

    blocks = (distinct.groupBy("component").agg(F.count("*").alias("docs"), F.sum("n").alias("shingles"))
              .where("docs > 1")
              .select("component", F.greatest(F.ceil(F.col("docs") / BLOCK_DOCS),
                                              F.ceil(F.col("shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks")))
    compared = tables.save("compared", distinct.join(blocks, "component")
                           .select(F.col("first").alias("id"), "component", "blocks",
                                   F.pmod(F.xxhash64("first"), "blocks").cast("int").alias("block")))
    texts = docs.join(broadcast_if_small(compared), "id")
    sets = append_columns(texts, "text", ["id", "component", "blocks", "block"], "shingles array<bigint>",
                          partial(_sets, length=length))
    tiles = (sets.where(F.size("shingles") > 0)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
             .select("id", "component", "low", "high", "block", "shingles"))

    def link(tile: pa.Table) -> pa.Table:
        return _link(tile, percent)

    links = tiles.groupBy("component", "low", "high").applyInArrow(link, "a bigint, b bigint")
    groups = connected_components(tables.save("links", links.union(copies)), tables, "groups")
    return (rows.join(groups.withColumnRenamed("node", "id"), "id", "left")
            .select("id", F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")))
