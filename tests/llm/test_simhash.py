"""Similarity fingerprints against a plain Python version, pair by pair."""

import random
import re

import numpy as np
import xxhash

from retail_lens.llm import simhash
from retail_lens.llm.jobs import similar_fingerprints


def plain_fingerprint(text, length=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    parts = [" ".join(words[i:i + length]) for i in range(max(len(words) - length + 1, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """Smallest id connected with each, by comparing all pairs until nothing changes."""
    group = {i: i for i in prints}
    for _ in prints:
        before = dict(group)
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2)
        if before == group:
            break
    return group


def test_documents_are_grouped_like_by_comparing_all_pairs(spark, tmp_path):
    rng = random.Random(3)
    base = [" ".join(rng.choices("ab BC dé ÀÉ e1 f-g h".split(), k=n)) for n in [0, 1, 2, 3, 4, 30, 60, 90]]
    texts = {i: t for i, t in enumerate(base, 50)} | {1: None, 2: "", 3: " \t\x0b\n", 4: "é\x85x y"}
    for i in range(100, 220):  # copies with a word changed, so that fingerprints lie close together
        words = (base[5 + i % 3] + " tail" * 40).split()
        words[rng.randrange(len(words))] = rng.choice(["x", "y", "tail"])
        texts[i] = rng.choice(" \n").join(words)
    rows = [(i, t, "k") for i, t in texts.items()]
    schema = "doc_id bigint, text string, fingerprint string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    groups = plain_groups(prints)
    found = similar_fingerprints(spark, str(tmp_path)).collect()
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in found} == {(i, f"{prints[i]:016x}", groups[i]) for i in texts}
    assert len(found) == len(texts) and 5 < len(set(groups.values())) < len(texts) - 20


def test_pairs_are_complete_at_any_distance(spark):
    rng = random.Random(4)
    prints = [0, 1, 3, 7, (1 << 64) - 1, 1 << 63] + [rng.getrandbits(64) for _ in range(40)]
    prints += [p ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) ^ (1 << rng.randrange(64) if i % 2 else 0) for i, p in enumerate(prints)]
    prints = np.unique(np.array(prints, np.uint64))
    table = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "fingerprint bigint")
    got = {frozenset(r) for r in simhash.near_fingerprints(table).collect()}
    signed = prints.view(np.int64).tolist()
    assert got == {frozenset((signed[i], signed[j])) for i in range(len(prints)) for j in range(i)
                   if (int(prints[i]) ^ int(prints[j])).bit_count() <= 2}


def test_odd_rows(spark):
    rows = [(5, "a b c"), (5, "x y z"), (7, "a b c"), (None, "a b c"), (7, "a b c")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = sorted((r.id or 0, r.component_id or 0) for r in simhash.simhash_groups(docs).collect())
    assert found == [(0, 0), (5, 5), (5, 5), (7, 5), (7, 5)]
    assert simhash.simhash_groups(docs.limit(0)).count() == 0


def test_slices_do_not_change_a_fingerprint(monkeypatch):
    text = " ".join(random.Random(6).choices(["ab", "c", "déf"], k=500))
    whole = simhash.fingerprint(text.encode(), 3)
    monkeypatch.setattr(simhash, "SLICE_BYTES", 5)
    assert simhash.fingerprint(text.encode(), 3) == whole == plain_fingerprint(text)
