"""Ranked search against a plain Python version that scores every document for every query."""

import math
import random
import re
from collections import Counter

import pytest

from retail_lens.llm import lexical_search
from retail_lens.llm.jobs import passage_search


def terms_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower))


def plain_search(docs, queries, best=10):
    held = {d: terms_of(t) for d, t in docs}
    lengths = {d: sum(c.values()) for d, c in held.items()}
    n_docs, total = sum(n > 0 for n in lengths.values()), sum(lengths.values())
    found = set()
    for item, text in queries:
        scores = []
        for doc, counts in held.items():
            score = 0
            for term in terms_of(text):
                df, tf = sum(term in c for c in held.values()), counts[term]
                if tf:
                    m = 100 - 90 + 90 * lengths[doc] * n_docs // total
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                    score += weight * (1_000_000_000 * tf // (1000 * tf + 8 * m))
            if score:
                scores.append((-score, doc))
        found |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:best], 1)}
    return found


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(2)
    words = [f"{a}{b}" for a in "abcdefgÉ" for b in "xyz019"]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(rng.choices(words, weights, k=rng.randint(0, 60)))) for i in range(400)]
    docs += [(500, None), (501, ""), (502, docs[3][1]), (503, docs[3][1]), (504, "AX, ax! " * 3000)]
    queries = [(i, " ".join(rng.choices(words, k=rng.randint(1, 40)))) for i in range(40)]
    queries += [(50, docs[3][1]), (51, None), (52, "..."), (53, "unheard"), (54, "ax")]
    return docs, queries


@pytest.mark.parametrize("batch_terms,postings,paired", [(50_000, 1_000_000, 16), (60, 300, 4), (10, 1, 0)])
def test_ranks_equal_those_of_scoring_everything(spark, corpus, tmp_path, monkeypatch, batch_terms, postings, paired):
    monkeypatch.setattr(lexical_search, "BATCH_TERMS", batch_terms)
    monkeypatch.setattr(lexical_search, "SEGMENT_POSTINGS", postings)
    monkeypatch.setattr(lexical_search, "PAIRED_TERMS", paired)
    docs, queries = corpus
    queries = queries if batch_terms > 10 else queries[:4]
    rows = [(i, t, 7) for i, t in docs]
    spark.createDataFrame(rows, "doc_id bigint, text string, score bigint").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(queries, "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = passage_search(spark, str(tmp_path)).collect()
    assert {tuple(r) for r in found} == plain_search(docs, queries) and len(found) == len({tuple(r) for r in found})


def test_a_pair_bound_lies_below_the_sum_of_its_terms(spark, corpus):
    import numpy as np
    from pyspark.sql import Row
    counts = np.array([1, 1, 1, 1], np.int64)
    terms = np.array([5, 9, 5, 9], np.uint64)
    batch = lexical_search.QueryBatch([Row(query=0, terms=[5, 9])], {5: 2, 9: 2}, 40, 400, 10)
    apart = lexical_search.Segment(batch, np.full(4, 10), np.array([0, 1, 2, 3]), terms, counts)
    together = lexical_search.Segment(batch, np.full(4, 10), np.array([0, 0, 2, 3]), terms, counts)
    assert len(apart.bounds) == 1 and together.bounds[0] == 2 * apart.bounds[0]


def test_empty_tables(spark, tmp_path):
    for name, key in [("documents", "doc_id"), ("benchmark", "item_id")]:
        spark.createDataFrame([], f"{key} bigint, text string").write.parquet(f"{tmp_path}/{name}.parquet")
    assert passage_search(spark, str(tmp_path)).count() == 0
