"""Token alignment against a plain Python version that uses each tokenizer's own library."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from retail_lens.llm import token_alignment
from retail_lens.llm.jobs import tokenizer_alignment

FOLDER = os.environ.get("TOKENIZER_DIR", "")


@pytest.fixture(scope="module")
def tokenizers():
    first = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    return first, sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))


def plain_tokens(text, first, second):
    """``(id, start, end)`` of the tokens of both sides; none if a side does not keep the bytes."""
    letters, whole = token_alignment.byte_letters(), (" " + (text or "")).encode()
    one = [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in first.encode(" " + (text or ""), add_special_tokens=False).ids]
    piece = second.id_to_piece
    two = [(i, bytes([int(piece(i)[3:5], 16)]) if second.is_byte(i) else piece(i).replace("▁", " ").encode())
           for i in second.encode(text or "")]
    if not text or any(b"".join(t for _, t in side) != whole for side in (one, two)):
        return [], []
    placed = []
    for side in (one, two):
        at, own = 0, []
        for i, token in side:
            own.append((i, at, at + len(token)))
            at += len(token)
        placed.append(own)
    return placed


def plain_alignment(texts, first, second):
    links, groups, result = {}, {}, {}
    for doc, text in texts.items():
        one, two = plain_tokens(text, first, second)
        links[doc] = [(a, b) for a, s, e in one for b, t, f in two if s < f and t < e]
        cuts = sorted({e for _, _, e in one} & {f for _, _, f in two})
        groups[doc] = ";".join("|".join(",".join(str(i) for i, s, e in side if low < e <= high) for side in (one, two))
                               for low, high in zip([0, *cuts], cuts))
        result[doc] = [len(one), len(two), len(cuts), len(links[doc])]
    counts = Counter(link for own in links.values() for link in own)
    highest = defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    for doc, own in links.items():
        digest = hashlib.sha256(groups[doc].encode()).hexdigest() if own else ""
        result[doc] += [sum(counts[link] == highest[link[1]] for link in own), sum(counts[link] for link in own), digest]
    return {(doc, *values) for doc, values in result.items()}


@pytest.mark.parametrize("slice_chars,frequent", [(1 << 16, 1 << 16), (20, 5)])
def test_alignment_equals_plain_python(spark, tokenizers, tmp_path, monkeypatch, slice_chars, frequent):
    monkeypatch.setattr(token_alignment, "SLICE_CHARS", slice_chars)
    monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", frequent)
    rng = random.Random(8)
    words = ["the", "cat", "Straße", "naïve", "l'été", "12345", "don't", "日本語", "🙂", "<s>", "<0x41>", "<|endoftext|>", " ", "\x00", "aaaa",
             "  ", "\n\n", "\t", "x_y", "été,", "thtion", "ereblly."]
    texts = {i: "".join(rng.choice(words) + rng.choice(["", " ", " ", "  "]) for _ in range(rng.randint(1, 60))) for i in range(60)}
    texts |= {100: None, 101: "", 102: " ", 103: "a ▁ b", 104: texts[5], 105: "é ﬁ Ａ", 106: "\r\n"}
    spark.createDataFrame([(i, t, 3) for i, t in texts.items()], "doc_id bigint, text string, n_a int").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet")
    found = tokenizer_alignment(spark, str(tmp_path)).collect()
    assert {tuple(r) for r in found} == plain_alignment(texts, *tokenizers) and len(found) == len(texts)


def test_repeated_and_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (None, None)], "doc_id bigint, text string")
    files = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    rows = token_alignment.align_tokens(docs, *files, ["doc_id"]).collect()
    assert sorted(r.count_sum for r in rows) == [0, 6, 6, 6]
    assert token_alignment.align_tokens(docs.limit(0), *files, ["doc_id"]).count() == 0


def test_both_libraries_split_texts_alike(tokenizers):
    """The byte-pair side is encoded by another library than the one its file is made for."""
    own = token_alignment.Tokenizers(*(open(os.path.join(FOLDER, f), "rb").read() for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")))
    points = [chr(p) for p in range(0x3000) if not 0xD800 <= p < 0xE000]
    texts = [f" a{c}1 {c}{c} b {c}" for c in points]
    expected = [e.ids for e in tokenizers[0].encode_batch(texts, add_special_tokens=False)]
    assert [own.first.encode_ordinary(t) for t in texts] == expected
