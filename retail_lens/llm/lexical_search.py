"""Rank documents for text queries by the rare words they share.

A document's score for a query is the sum of the impacts of their common terms: a term's rarity times
its frequency in the document, damped for long documents.  ``index_documents`` writes the terms of all
documents once; ``search`` answers any number of queries from there.

Documents are searched in segments.  In a segment each query term has a posting list with its highest
impact, and the rarest terms of a query are taken in pairs, whose intersected lists give the highest
impact that both terms have in one document.  Two rare terms seldom meet, so a pair's bound lies well
below the sum of its terms' bounds.  A segment whose bounds add up to less than the worst result so far
is skipped for the query; elsewhere, parts with low bounds are only looked up in documents that the
other parts bring near enough.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from .batches import append_columns, list_array, pieces, texts_of
from .words import ALPHANUMERIC, WordIndex, split_words
from .work_tables import WorkTables

#: Terms of queries that are searched for together, in one pass over the index.
BATCH_TERMS = 50_000

#: A query's rarest terms of which pairs are formed.
PAIRED_TERMS = 16

#: Distinct terms of documents in a segment.
SEGMENT_POSTINGS = 1_000_000

#: Posting list entries that are intersected at a time.
_INTERSECTED = 1_000_000


def _terms(texts: pa.Array) -> list[pa.Array]:
    """Number of terms, distinct terms and their frequencies of each text."""
    words = split_words(texts, ALPHANUMERIC)
    owner = words.owners()
    order = np.lexsort((words.hashes, owner))
    term, owner = words.hashes[order], owner[order]
    new = np.flatnonzero(np.append(True, (term[1:] != term[:-1]) | (owner[1:] != owner[:-1]))[:len(term)])
    distinct = np.bincount(owner[new], minlength=len(texts))
    return [pa.array(words.counts), list_array(term[new].view(np.int64), distinct),
            list_array(np.diff(np.append(new, len(term))).astype(np.int32), distinct)]


def index_documents(docs: DataFrame, tables: WorkTables, *, doc_id: str = "doc_id", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """The terms of every document, ``(id, n, terms, counts)``, and of how many documents each ``term`` is part.

    Terms are runs of digits, letters a-z and characters beyond ASCII, after lower-casing A-Z, told
    apart by 64-bit hashes.
    """
    source = docs.select(F.col(f"`{doc_id}`").cast("bigint").alias("id"), F.col(f"`{text}`").alias("text"))
    index = tables.save("index", append_columns(source, "text", ["id"], "n bigint, terms array<bigint>, counts array<int>", _terms))
    vocabulary = index.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("documents"))
    return index, tables.save("vocabulary", vocabulary)


class QueryBatch:
    """Queries cut into parts: pairs of their rarest terms, and single terms (the second is -1)."""

    def __init__(self, queries: list[Row], known: dict[int, int], documents: int, length: int, best: int):
        self.numbers = np.array([q.query for q in queries], np.int64)
        self.documents, self.length, self.best = documents, length, best
        self.terms = WordIndex(np.array(sorted(known), np.int64).view(np.uint64))
        held = [known[t] for t in self.terms.sorted.view(np.int64).tolist()]
        self.weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held], np.int64)
        parts, sizes = [], []
        for query in queries:
            own = np.searchsorted(self.terms.sorted, np.array([t for t in query.terms if t in known], np.int64).view(np.uint64))
            own = own[np.argsort(-self.weights[own], kind="stable")]
            paired = min(len(own), PAIRED_TERMS) // 2 * 2
            parts += [own[:paired].reshape(-1, 2), np.stack([own[paired:], np.full(len(own) - paired, -1)], axis=1)]
            sizes.append(paired // 2 + len(own) - paired)
        self.parts = np.concatenate(parts) if parts else np.empty((0, 2), np.int64)
        self.first = np.append(0, np.cumsum(sizes, dtype=np.int64))
        paired = self.parts[:, 1] >= 0
        self.pairs, self.pair = np.unique(self.parts[paired], axis=0, return_inverse=True)
        self.paired = np.flatnonzero(paired)


class Segment:
    """Posting lists of a batch's terms over some documents, with what bounds their impacts."""

    def __init__(self, batch: QueryBatch, lengths: np.ndarray, owner: np.ndarray, terms: np.ndarray, counts: np.ndarray):
        at, term = batch.terms.find(terms)
        doc, count = owner[at], counts[at].astype(np.int64)
        damping = 10 + 90 * lengths * batch.documents // max(batch.length, 1)
        impact = batch.weights[term] * (1_000_000_000 * count // (1000 * count + 8 * damping[doc]))
        self.size = len(lengths)
        place = term * self.size + doc
        order = np.argsort(place, kind="stable")
        self.place, self.doc, self.impact = place[order], doc[order], impact[order]
        self.start = np.searchsorted(self.place, np.arange(len(batch.weights) + 1) * self.size)
        self.held = np.diff(self.start)
        highest = np.zeros(len(self.held) + 1, np.int64)  # the last stands for no term
        some = np.flatnonzero(self.held)
        if len(some):
            highest[some] = np.maximum.reduceat(self.impact, self.start[some])
        self.bounds = np.maximum(highest[batch.parts[:, 0]], highest[batch.parts[:, 1]])
        self.bounds[batch.paired] = np.maximum(self.bounds[batch.paired], self.joint(batch.pairs)[batch.pair])

    def look_up(self, term: np.ndarray, doc: np.ndarray) -> np.ndarray:
        """Impact of each term in the document beside it, 0 where it is missing."""
        if not len(self.place):
            return np.zeros(np.broadcast(term, doc).shape, np.int64)
        wanted = term * self.size + doc
        at = np.minimum(np.searchsorted(self.place, wanted), len(self.place) - 1)
        return np.where(self.place[at] == wanted, self.impact[at], 0)

    def joint(self, pairs: np.ndarray) -> np.ndarray:
        """Highest impact that both terms of a pair have together in one document; 0 if they never meet."""
        found = np.zeros(len(pairs), np.int64)
        swap = self.held[pairs[:, 0]] > self.held[pairs[:, 1]]
        short, long = np.where(swap, pairs[:, 1], pairs[:, 0]), np.where(swap, pairs[:, 0], pairs[:, 1])
        ends, low = np.cumsum(self.held[short]), 0
        while low < len(pairs):
            before = ends[low - 1] if low else 0
            high = max(low + 1, int(np.searchsorted(ends, before + _INTERSECTED, "right")))
            sizes = self.held[short[low:high]]
            pair = np.repeat(np.arange(low, high), sizes)
            at = np.arange(len(pair)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + self.start[short[pair]]
            other = self.look_up(long[pair], self.doc[at])
            both = other > 0
            np.maximum.at(found, pair[both], self.impact[at[both]] + other[both])
            low = high
        return found

    def scores(self, parts: np.ndarray, bounds: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that may score ``least`` or more, among them all that do, with their scores."""
        order = np.argsort(bounds, kind="stable")
        below = np.cumsum(bounds[order])
        few = int(np.searchsorted(below, least))  # these parts alone cannot reach the least score
        terms = parts[order[few:]].ravel()
        terms = terms[terms >= 0]
        sizes = self.held[terms]
        at = np.arange(sizes.sum()) + np.repeat(self.start[terms] - np.cumsum(sizes) + sizes, sizes)
        total = np.bincount(self.doc[at], self.impact[at], minlength=self.size).astype(np.int64)
        rest = below[few - 1] if few else 0
        doc = np.flatnonzero((total > 0) & (total + rest >= least))
        total = total[doc]
        for i in range(few - 1, -1, -1):
            near = total + below[i] >= least
            doc, total = doc[near], total[near]
            if not len(doc):
                break
            for term in parts[order[i]]:
                if term >= 0:
                    total = total + self.look_up(term, doc)
        return doc, total


def _segments(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
    """Ids, lengths, and the owner, term and count of each posting, for runs of documents."""
    ids, lengths = np.asarray(batch.column(0)), np.asarray(batch.column(1))
    sizes = np.asarray(batch.column(2).value_lengths()).astype(np.int64)
    terms, counts = np.asarray(batch.column(2).flatten()).view(np.uint64), np.asarray(batch.column(3).flatten())
    ends, low = np.append(0, np.cumsum(sizes)), 0
    while low < len(ids):
        high = max(low + 1, int(np.searchsorted(ends, ends[low] + SEGMENT_POSTINGS, "right")) - 1)
        own = slice(ends[low], ends[high])
        yield ids[low:high], lengths[low:high], np.repeat(np.arange(high - low), sizes[low:high]), terms[own], counts[own]
        low = high


def _search(batches: Iterator[pa.RecordBatch], queries: QueryBatch) -> Iterator[pa.RecordBatch]:
    """The best documents of a partition for each query: ``(query, doc_id, score)``."""
    best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(queries.numbers)
    least = np.ones(len(best), np.int64)
    for batch in batches:
        for ids, *postings in _segments(batch):
            segment = Segment(queries, *postings)
            reachable = np.diff(np.append(0, np.cumsum(segment.bounds))[queries.first])
            for q in np.flatnonzero(reachable >= least):
                own = slice(queries.first[q], queries.first[q + 1])
                doc, score = segment.scores(queries.parts[own], segment.bounds[own], least[q])
                doc, score = np.append(best[q][0], ids[doc]), np.append(best[q][1], score)
                order = np.lexsort((doc, -score))[:queries.best]
                best[q] = doc[order], score[order]
                if len(order) == queries.best:
                    least[q] = score[order[-1]]
    found = [len(doc) for doc, _ in best]
    if sum(found):
        columns = [np.repeat(queries.numbers, found), *(np.concatenate(column) for column in zip(*best))]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query", "doc_id", "score"])


def search(index: DataFrame, vocabulary: DataFrame, queries: DataFrame, tables: WorkTables, *, query_id: str = "item_id",
           text: str = "text", best: int = 10) -> DataFrame:
    """The ``best`` documents for each query, ``(query_id, rank, doc_id, score)``, ranked from 1.

    Only scores above 0 count; equal ones rank by ascending id.  ``index`` and ``vocabulary`` come from
    ``index_documents``.  Queries are read and answered in batches, so there may be any number.

    NULL texts, texts without terms and queries that match nothing have no rows.  Documents with a NULL
    id count in the statistics but are never results.  Each row of queries gets its own ranking and each row
    of documents its own rank, also where ids repeat.
    """
    documents, length = index.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    source = queries.select(F.col(f"`{query_id}`").alias("item"), F.col(f"`{text}`").alias("text"))
    source = append_columns(source, "text", ["item"], "n bigint, terms array<bigint>, counts array<int>", _terms)
    source = tables.save("queries", source.withColumn("query", F.monotonically_increasing_id()))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    found = None
    for number, batch in enumerate(_query_batches(source)):
        terms = index.sparkSession.createDataFrame([(t,) for t in {t for q in batch for t in q.terms}], "term bigint")
        known = {r.term: r.documents for r in vocabulary.join(F.broadcast(terms), "term").collect()}
        own = QueryBatch(batch, known, documents, length, best)
        near = index.where("id is not null").mapInArrow(lambda rows, own=own: _search(rows, own), "query bigint, doc_id bigint, score bigint")
        ranked = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
        ranked = tables.save(f"found_{number}", ranked)
        found = ranked if found is None else found.union(ranked)
    if found is None:
        found = index.sparkSession.createDataFrame([], "query bigint, doc_id bigint, score bigint, rank int")
    return found.join(source.select("query", "item"), "query").select(F.col("item").alias(query_id), "rank", "doc_id", "score")


def _query_batches(queries: DataFrame) -> Iterator[list[Row]]:
    """Queries with terms, read one by one and handed on in batches of about ``BATCH_TERMS`` terms."""
    batch, held = [], 0
    for query in queries.where("n > 0").select("query", "terms").toLocalIterator():
        batch.append(query)
        held += len(query.terms)
        if held >= BATCH_TERMS:
            yield batch
            batch, held = [], 0
    if batch:
        yield batch
