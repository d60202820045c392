"""Language, fingerprints, personal data, line repeats and packing on small, odd rows."""

import hashlib
import os
import random
import re

import numpy as np
import pytest

from retail_lens.llm import winnowing
from retail_lens.llm.language_id import identify_language, in_known_language, learn_profiles
from retail_lens.llm.line_dedup import FUZZY_WORDS, remove_repeated_lines, within_one_word
from retail_lens.llm.packing import Encoder, best_fit_decreasing, pack_documents
from retail_lens.llm.personal_data import personal_data
from retail_lens.llm.winnowing import K, WINDOW, code_points, edit_sensitivity, gram_hashes, winnow

# Made-up sentences for the test.
ENGLISH = "the quick thing that was there with the other things and then this one went through the weather"
GERMAN = "der schnelle hund und die katze sind nicht auf der straße sondern zwischen den häusern geblieben"


def test_languages_and_texts_without_letters(spark):
    rows = [(1, ENGLISH, "en"), (2, GERMAN, "de"), (3, None, "en"), (4, "the weather was there", None),
            (5, "die häuser sind nicht schnell", None), (6, "123 !!", "de"), (7, "", None), (None, ENGLISH, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify_language(docs, learn_profiles(docs), ["doc_id"]).collect()}
    assert {k: v[0] for k, v in got.items()} == {1: "en", 2: "de", 3: "und", 4: "en", 5: "de", 6: "und", 7: "und", None: "en"}
    assert all(0 <= score <= 1 for _, score in got.values())
    nothing = learn_profiles(docs.limit(0))
    assert {r.lang_pred for r in identify_language(docs, nothing, []).collect()} == {"und"}


def test_texts_in_unlabelled_languages_go(spark):
    rng = random.Random(3)
    # Made-up texts for the test: words of one language in random order, from two words to several hundred.
    labelled = [(" ".join(rng.choices(words.split(), k=size)), name) for words, name in ((ENGLISH, "en"), (GERMAN, "de"))
                for size in [2, 3, 5, 8, 20, 60, 400] * 12]
    known = [("the weather was there", None), ("die häuser sind nicht schnell", None)]
    foreign = [("wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw", None),
               ("все люди рождаются свободными и равными в своем достоинстве и правах", None),
               ("kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan", None), ("123 !!", "de")]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(labelled + known + foreign)], "doc_id int, text string, lang string")
    kept = in_known_language(docs, learn_profiles(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == list(range(len(labelled + known)))
    few = docs.where(f"doc_id in (6, 90) or doc_id >= {len(labelled)}")  # one labelled text a language
    assert {r.text for r in in_known_language(few, learn_profiles(few)).collect()}.isdisjoint(t for t, _ in foreign)


def test_winnowing_takes_the_rightmost_minimum_of_every_window():
    for text in ["", "ab", ENGLISH, ENGLISH * 5, "a" * 500, "ab" * 300]:
        points = code_points(text)
        hashes = gram_hashes(points, min(K, len(points))) if text else np.empty(0, np.uint64)
        key = hashes >> np.uint64(24)  # the part of a hash that is compared
        size = min(WINDOW, len(key))
        chosen = {max(range(i, i + size), key=lambda j: (-int(key[j]), j)) for i in range(len(key) - size + 1)} if size else set()
        assert winnow(points)[0].tolist() == sorted(chosen)


def test_edited_texts_follow_the_next_document(spark):
    texts = {3: "abcdefg", 5: None, 8: "xy", 13: "häuser " * 40, 21: "q"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").repartition(3)
    for blocks in (1, 2, 8):
        got = {r.id: r for r in edit_sensitivity(docs, blocks=blocks).collect()}
        ids = sorted(texts)
        for one, two in zip(ids, ids[1:] + ids[:1]):
            own, after = texts[one] or "", texts[two] or ""
            half = len(own) // 2
            edited = own[:len(own) - half] + after[:half]
            assert got[one].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and got[one].n_chars == len(own)
    assert edit_sensitivity(docs.limit(0)).count() == 0


def test_edited_texts_of_very_large_ids(spark):
    ids = [-2**63 + 5, -2**53 - 1, 2**53 + 1, *(2**63 - 1 - 700 * i for i in reversed(range(12)))]
    docs = spark.createDataFrame([(x, f"text {i}") for i, x in enumerate(ids)], "doc_id bigint, text string").repartition(3)
    for blocks in (1, 4, 64):
        got = {r.id: r.edited_sha256 for r in edit_sensitivity(docs, blocks=blocks).collect()}
        texts = [f"text {i}" for i in range(len(ids))]
        assert got == {x: hashlib.sha256((own[:len(own) - len(own) // 2] + after[:len(own) // 2]).encode()).hexdigest()
                       for x, own, after in zip(ids, texts, texts[1:] + texts[:1])}


def test_ranges_follow_the_size_of_the_texts(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"text {i} " * 9) for i in range(60)], "doc_id bigint, text string")
    whole = sorted(edit_sensitivity(docs).collect())
    monkeypatch.setattr(winnowing, "BLOCK_BYTES", 200)
    monkeypatch.setattr(winnowing, "LEAST_BLOCKS", 2)
    many = edit_sensitivity(docs)
    assert sorted(many.collect()) == whole and many.rdd.getNumPartitions() > 20


def test_account_numbers_before_other_words(spark):
    # Made-up texts for the test around example account numbers.
    german, british = "DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"
    texts = {f"{german} Please": [german], f"{german} 2024": [german], f"to {german} BIC COBADEFF": [german],
             f"{british} {german} A1": [british, german], f"{german}1": [], f"{german}Please": [], "NO93 8601 1117 947 OSLO": ["NO93 8601 1117 947"],
             "DE88370400440532013000 Please": [], "MT84MALT011000012345MTLCAST001S 7": ["MT84MALT011000012345MTLCAST001S"]}
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {r.text: [(s.start, s.end) for s in r.spans if s.kind == "iban"] for r in personal_data(docs, ["text"]).collect()}
    assert got == {t: [(t.index(n), t.index(n) + len(n)) for n in found] for t, found in texts.items()}


def test_personal_data_places_and_checks(spark):
    # Made-up addresses and numbers for the test.
    texts = ["ü mail me@x.example.com, a@b.c_d@e.f", "10.0.0.256 1.2.3.4.5.6.7.8 007.0.0.1", "4111 1111-1111 1111 4111111111111112",
             "+1 (269) 555-3296 +12 34", "account GB82 WEST 1234 5698 7654 32.", "", None, "9" * 3000, "1.1.1.1 " * 200]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in personal_data(docs, ["doc_id"]).collect()}
    assert got[0] == [("email", 7, 23), ("email", 25, 30), ("email", 30, 36)]
    assert got[1] == [("ip", 11, 18), ("ip", 19, 26), ("ip", 27, 36)]
    assert got[2] == [("adjoining_card", 0, 19)]
    assert got[3] == [("phone", 0, 17)]
    assert ("iban", 8, 35) in got[4]
    assert got[5] == got[6] == got[7] == []
    assert got[8] == [("ip", m.start(), m.end()) for m in re.finditer("1.1.1.1", texts[8])]


def test_secrets_and_scores(spark):
    # Made-up keys and numbers for the test.
    key = "0a1b2c3d4e5f6a7b8c9d"
    texts = {f'x token = "{key}"': [("secret", 11, 31, 0.9)], f"API_KEY:{key}!": [("secret", 8, 28, 0.9)], f"commit {key}": [],
             "key = onlylettersinthisword": [], f"token = {key[:15]}": [],
             "pay 4111111111111111": [("card", 4, 20, 0.85)], "see 4111111111111111": [("card", 4, 20, 0.7)],
             "see 4111111111111111 5500005555555559": [("adjoining_card", 4, 20, 0.6), ("adjoining_card", 21, 37, 0.6)]}
    found = personal_data(spark.createDataFrame([(t,) for t in texts], "text string"), ["text"])
    assert {r.text: [(s.kind, s.start, s.end, round(s.score, 6)) for s in r.spans] for r in found.collect()} == texts


def test_lines_repeat_exactly_or_but_for_one_word(spark):
    line = "one two three four five six seven eight nine"
    rows = [(1, f"{line}\nshort line\n\nkept"), (2, f"{line.upper()}\n\nshort  line\nshort lines"),
            (3, line.replace("five", "5") + "\n" + line.replace(" four", "") + "\nnew"), (4, None), (5, ""),
            (6, line.replace("one two", "two one")), (None, line)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(2)
    got = {r.id: (r.text, r.n_removed) for r in remove_repeated_lines(docs).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("\nshort lines", 2), 3: ("new", 2), 4: (None, 0), 5: ("", 0), 6: (rows[5][1], 0),
                   None: (line, 0)}
    assert within_one_word([1, 2, 3], [1, 3]) and within_one_word([1, 2], [1, 5]) and not within_one_word([1, 2], [2, 1])


@pytest.mark.parametrize("fuzzy_words", [FUZZY_WORDS, 3, 1])
def test_repeated_lines_equal_brute_force(spark, fuzzy_words):
    rng = random.Random(11)
    base = [[rng.choice("ba co di fu ge la me ni".split()) for _ in range(size)] for size in (7, 8, 9, 12, *[fuzzy_words] * (fuzzy_words < 7)) for _ in range(4)]

    def line():  # made-up lines for the test, most of them near another one
        words = list(rng.choice(base))
        at = rng.randrange(len(words))
        words[at:at + rng.randrange(2)] = rng.choice([[], ["po"], ["Ru"]])
        return " ".join(words)

    rows = [(i // 2 if i < 6 else i, "\n".join(line() for _ in range(rng.randrange(1, 9)))) for i in range(40)]
    places = {}
    for doc, text in rows:
        for number, words in enumerate(text.lower().split("\n")):
            key = tuple(words.split())
            places[key] = min(places.get(key, (doc, number)), (doc, number))
    near = {a for a in places for b in places
            if places[b] < places[a] and min(len(a), len(b)) >= fuzzy_words and within_one_word(list(a), list(b))}
    gone = {(doc, number) for doc, text in rows for number, words in enumerate(text.lower().split("\n"))
            if (key := tuple(words.split())) and (key in near or places[key] < (doc, number))}
    expected = [(doc, "\n".join(t for n, t in enumerate(text.split("\n")) if (doc, n) not in gone)) for doc, text in rows]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    assert sorted((r.id, r.text) for r in remove_repeated_lines(docs, fuzzy_words=fuzzy_words).collect()) == sorted(expected)


def test_packing_loses_no_token(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    texts = ["", None, ENGLISH, GERMAN * 40, "a\n\n b  c  ", " lead", "tab\t\tend\n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    with open(path, "rb") as file:
        encoder = Encoder(file.read())
    parts = {}
    for row in pack_documents(docs, path, capacity=64).collect():
        ids, places = (np.frombuffer(x, "<u2") for x in (row.input_ids, row.position_ids))
        assert len(ids) == 64 and row.cu_seqlens[-1] == row.n_tokens
        for low, high, doc, offset in zip(row.cu_seqlens, row.cu_seqlens[1:], row.doc_ids, row.doc_offsets):
            assert places[low:high].tolist() == list(range(high - low))
            parts.setdefault(doc, {})[offset] = ids[low:high].tolist()
    for doc, text in enumerate(texts):
        tokens = sum((ids for _, ids in sorted(parts[doc].items())), [])
        assert tokens == encoder.encoding.encode_ordinary(text or "") + [encoder.end]


def test_best_fit_takes_the_fullest_sequence_with_room():
    assert best_fit_decreasing(np.array([6, 5, 4, 3, 2]), 10) == [[0, 2], [1, 3, 4]]
    assert best_fit_decreasing(np.array([10, 7, 6, 3, 4]), 10) == [[0], [1, 3], [2, 4]]
    assert best_fit_decreasing(np.array([], int), 10) == []
