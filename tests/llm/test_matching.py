"""Shingle joins, benchmark overlap and licence wording against brute force on small, odd rows."""

import random
import re

import pytest

from retail_lens.llm.decontamination import benchmark_overlap
from retail_lens.llm.licenses import NOTICES, PHRASES, Automaton, license_matches
from retail_lens.llm.shingle_join import similar_groups

# Made-up texts for the test: copies, near copies, odd spacing, no words, NULL.
RANDOM = random.Random(5)
VOCABULARY = [a + b for a in "ba co di fu ge".split() for b in "la me ni po ru".split()]
BASE = [" ".join(RANDOM.choices(VOCABULARY, k=size)) for size in (3, 12, 60, 60, 300)]


def near(text, edits):
    words = text.split()
    for _ in range(edits):
        words[RANDOM.randrange(len(words))] = RANDOM.choice(VOCABULARY).upper()
    return "  ".join(words)


TEXTS = [None, "", " \n\t", "ba", "BA", *BASE, *[near(t, n) for t in BASE for n in (0, 1, 1, 2, 3, 5)],
         BASE[2] + " " + BASE[3], "Éla " * 30, "éla " * 30]


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def brute_groups(texts, length, percent):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        size = min(length, len(words))
        sets.append({tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group)]


@pytest.mark.parametrize("length, percent", [(3, 90), (5, 80)])
def test_similar_groups_equal_brute_force(spark, length, percent):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string").repartition(3)
    got = {r.id: (r.n_shingles, r.component_id) for r in similar_groups(docs, length=length, percent=percent).collect()}
    assert [got[i] for i in range(len(TEXTS))] == brute_groups(TEXTS, length, percent)


def test_similar_groups_of_odd_tables(spark):
    schema = "doc_id bigint, text string, n_shingles string, component string"
    assert similar_groups(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, BASE[2], "x", "y"), (7, BASE[2], None, None), (7, BASE[2], None, None), (9, BASE[2], None, None)]
    got = sorted(similar_groups(spark.createDataFrame(rows, schema)).collect(), key=str)
    assert sorted((r.id, r.component_id) for r in got if r.id) == [(7, 7), (7, 7), (9, 7)]
    assert [r.component_id for r in got if r.id is None] == [None]


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def test_benchmark_overlap_equals_brute_force(spark):
    items = [(1, BASE[1]), (2, BASE[2]), (10, "la, ME; ni"), (3, None), (4, "..."), (2, BASE[2])]
    docs = [*TEXTS, "x la-me-ni la me ni y", "la me", " ".join(BASE[2].split()[5:40]).upper()]
    windows = {}
    for item, text in items:
        words = words_of(text)
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[i:i + size]), set()).add(str(item))
    expected = []
    for text in docs:
        words, hit, found = words_of(text), set(), set()
        for window, names in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found |= names
        expected.append((len(words), len(hit), sorted(found)))
    table = spark.createDataFrame([(i, t, "old") for i, t in enumerate(docs)], "doc_id int, text string, n_hit string")
    bench = spark.createDataFrame(items, "item_id int, text string")
    for filter_bits in (1 << 28, 64):  # few shingles that are no prefix enter the join, or nearly all
        got = benchmark_overlap(table, bench, table.columns, filter_bits=filter_bits).orderBy("doc_id").collect()
        assert [(r.n_words, r.n_hit, r.item_ids) for r in got] == expected
        assert [sum(h.end - h.start for h in r.hits) for r in got] == [n_hit for _, n_hit, _ in expected]
    assert benchmark_overlap(table, bench.limit(0), ["doc_id"]).where("n_hit > 0").count() == 0


def test_templates_accept_only_their_wording(spark):
    automaton = Automaton("granted <<optional>>free of charge<</optional>> to <<any 2>> use")

    def accepts(text):
        from retail_lens.llm.words import ALPHANUMERIC, hash_words
        hashes = hash_words(text, ALPHANUMERIC)
        return automaton.match(hashes, 0, len(hashes)) == len(hashes)

    assert accepts("granted to use") and accepts("Granted, free of charge, to a person: use")
    assert not accepts("granted free to use") and not accepts("granted to a very long use")
    with pytest.raises(ValueError):
        Automaton("<<any 3>> use")
    texts = ["Released under the MIT License.", "apache license version 2 apache license version 2", None, "", "CC BY-NC 4.0",
             "under the mit. license", "under the mitt license"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    templates = PHRASES + NOTICES
    got = {r.doc_id: [(templates[t].label, s) for t, s in zip(r.match_template, r.match_start) if t < len(PHRASES)]
           for r in license_matches(docs, templates, ["doc_id"]).collect()}
    assert got == {0: [("mit", 1)], 1: [("apache-2", 0), ("apache-2", 4)], 2: [], 3: [], 4: [("cc-by-nc", 0)],
                   5: [("mit", 0)], 6: []}
