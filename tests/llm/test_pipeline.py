"""The corpus pipeline over small tables: which documents stay, and that no stage touches other columns."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from retail_lens.llm import language_id
from retail_lens.llm.batches import texts_of

# Made-up languages for the test: words drawn from two alphabets, and one that no row is labelled with.
WORDS = {"xx": "abcdefgh", "yy": "opqrstuv", None: "ijklmnéè"}
EXTRA = ["score", "n_words", "n_hit", "hits", "item_ids", "repeats", "epochs", "epoch", "last_key", "mix_order", "id", "block", "lang_pred"]


def sentence(language, rng, words=40):
    return " ".join("".join(rng.choices(WORDS[language], k=rng.randint(2, 6))) for _ in range(words))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Labelled documents with copies, a benchmark passage, an unlabelled language, NULL and empty texts."""
    rng, folder = random.Random(5), str(tmp_path_factory.mktemp("corpus"))
    texts = {i: (sentence("xx" if i % 3 else "yy", rng), "xx" if i % 3 else "yy", "big" if i % 5 else "small") for i in range(300)}
    item = sentence("xx", rng, 15)
    texts[300] = (texts[7][0], "xx", "big")
    texts[301] = (texts[8][0] + " bead", "xx", None)
    texts[302] = (sentence("xx", rng) + " " + item, "xx", "big")
    texts[303] = (sentence(None, rng, 80), None, "big")
    texts[304], texts[305], texts[306] = (None, "xx", "big"), ("", None, "big"), ("123 !", "yy", "big")
    rows = [(i, *t, len(t[0] or "")) + tuple(1000 + i for _ in EXTRA) for i, t in texts.items()]
    rows += [rows[9], rows[9], (None, *rows[9][1:])]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    spark.createDataFrame(rows, schema + "".join(f", {c} bigint" for c in EXTRA)).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages_keep_clean_documents_and_foreign_columns(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables)
        assert docs.columns == columns
        rows = docs.collect()
        assert all(r[c] == 1000 + (9 if r.doc_id is None else r.doc_id) for r in rows for c in EXTRA)
        kept[name] = Counter(r.doc_id for r in rows)
    clean = set(range(300))
    assert set(kept["language"]) == clean | {300, 301, 302, None} and kept["language"][9] == 3
    one_left = kept["near_duplicates"]
    assert one_left[7] + one_left[300] == one_left[8] + one_left[301] == one_left[9] + one_left[None] == 1
    assert set(one_left) | {300, 301, None, 7, 8, 9} == set(kept["language"]) and max(one_left.values()) == 1
    assert set(kept["benchmarks"]) == set(one_left) - {302}
    assert set(kept["mixture"]) == set(kept["benchmarks"]) and max(kept["mixture"].values()) == 2


def test_pipeline_runs_on_empty_and_small_tables(spark, tables, tmp_path):
    assert corpus_pipeline.run(spark, tables).count() > 0
    spark.read.parquet(f"{tables}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{tables}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("slice_bytes,merged_at", [(7, 10), (64, 1 << 20), (1 << 17, 1 << 20)])
def test_ngrams_do_not_depend_on_slices(monkeypatch, slice_bytes, merged_at):
    monkeypatch.setattr(language_id, "SLICE_BYTES", slice_bytes)
    monkeypatch.setattr(language_id, "MERGED_AT", merged_at)
    rng = random.Random(1)
    texts = ["".join(rng.choices("abé ß1,ZÀ", k=rng.randint(0, 60))) for _ in range(80)] + ["", None, "  ", "a"]
    owner, _, count = language_id.ngrams(texts_of(pa.array(texts)), np.arange(len(texts)))
    for i, text in enumerate(texts):
        symbols, expected = "_", Counter()
        for letter in text or "":
            letter = letter.lower() if letter.isalpha() else "_"
            symbols += letter if (letter, symbols[-1]) != ("_", "_") else ""
        for n in (1, 2, 3):  # a leading gap does not tell an n-gram from the shorter one
            expected.update(symbols[j:j + n].lstrip("_") for j in range(len(symbols) - n + 1))
        del expected[""]
        assert sorted(count[owner == i]) == sorted(expected.values())
