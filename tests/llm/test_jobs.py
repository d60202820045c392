"""The jobs over whole tables give the rows that plain Python gives."""

import hashlib
import random
import re
import zlib

import pytest

from retail_lens.llm import jobs

WORDS = "the quick weather straße there other under mit license apache version 2 cc by nc Then über".split()

# Made-up addresses and numbers for the test, right and wrong ones.
PERSONAL = ["me.x@mail.example.com", "a@b.c_d@e.f", "10.0.0.1", "10.0.0.256", "1.2.3.4.5.6.7.8", "4111 1111 1111 1111",
            "4111-1111-1111-1112", "+1 (269) 555-3296", "+12 34", "+49 30 1234567-89"]
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
PLAIN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Made-up documents, pages and benchmark items: repeats, near copies, NULL, empty and wordless texts."""
    rng, folder = random.Random(5), str(tmp_path_factory.mktemp("tables"))
    texts = {i: " ".join(rng.choice([*WORDS, *PERSONAL, *PHRASES] if rng.random() < 0.3 else WORDS)
                         for _ in range(rng.choice([1, 2, 5, 30, 120]))) for i in range(3, 150, 2)}
    long = [i for i in texts if len(texts[i].split()) > 60]
    texts |= {200: texts[long[0]], 201: texts[long[0]].upper(), 202: texts[long[1]] + " end", 203: None, 204: "", 205: "?! -",
              206: "short", 207: "short", 208: None}
    items = [("a", " ".join(re.findall(PLAIN, lower(texts[long[2]]))[5:30])), ("b", "short"), ("c", None), ("d", "!"),
             ("e", " ".join(WORDS[:9] + ["nowhere"]))]
    pages = [(i, f"u{i}", html) for i, html in enumerate([None, "", "x", "x", "ü" * 50, "ü" * 50, "y" * 99, "y" * 99, "ü" * 50])]
    spark.createDataFrame([(i, t, None if i % 5 == 0 else "en", "s", 7) for i, t in texts.items()],
                          "doc_id bigint, text string, lang string, source string, n_words int").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame(pages, "page_id bigint, url string, html string").write.parquet(f"{folder}/pages.parquet")
    return folder, texts, items, pages


def rows(df, *columns):
    return {r[0]: tuple(r[1:]) for r in df.select(*columns).collect()}


def test_archived_pages(spark, corpus):
    folder, _, _, pages = corpus
    expected = {}
    for page, _, html in pages:
        data = (html or "").encode()
        first = min(p for p, _, other in pages if (other or "").encode() == data)
        again = len(data) >= 100 and first < page
        expected[page] = (len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response", first if again else None)
    assert rows(jobs.archived_pages(spark, folder), "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to") == expected


def test_document_languages(spark, corpus):
    folder, texts, _, _ = corpus
    got = rows(jobs.document_languages(spark, folder), "doc_id", "held_out", "lang_pred", "score")
    assert {i: r[:2] for i, r in got.items()} == {
        i: (zlib.crc32(str(i).encode()) % 4 == 2, "en" if any(c.isalpha() for c in t or "") else "und") for i, t in texts.items()}
    assert all(0 <= score <= 1 for _, _, score in got.values())


def test_fingerprint_sensitivity(spark, corpus):
    folder, texts, _, _ = corpus
    got = {r.doc_id: r for r in jobs.fingerprint_sensitivity(spark, folder).collect()}
    ids = sorted(texts)
    for one, two in zip(ids, ids[1:] + ids[:1]):
        own, after = texts[one] or "", texts[two] or ""
        assert got[one].edited_sha256 == sha(own[:len(own) - len(own) // 2] + after[:len(own) // 2])
        assert got[one].n_chars == len(own) and 0 <= got[one].near_next <= 1 and 0 <= got[one].near_edited <= 1
        assert all(got[one].fingerprint == got[i].fingerprint for i in ids if own == (texts[i] or ""))


def personal_spans(text):
    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    def digits(value):
        return re.sub("[^0-9]", "", value)

    kinds = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(x) <= 255 for x in v.split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 12 <= len(digits(v)) <= 19 and luhn(digits(v))),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15)}
    found = [(m.start(), number, m.end(), kind) for number, (kind, (pattern, valid)) in enumerate(kinds.items())
             for m in re.finditer(pattern, text) if valid(m[0])]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def test_personal_data_scan(spark, corpus):
    folder, texts, _, _ = corpus
    found = {i: personal_spans(t or "") for i, t in texts.items()}
    assert {kind for spans in found.values() for kind, _, _ in spans} == set(jobs.COUNTED_KINDS)
    got = rows(jobs.personal_data_scan(spark, folder), "doc_id", *[f"n_{k}" for k in jobs.COUNTED_KINDS], "base_sha256", "spans", "scores")
    for i, spans in found.items():
        listed = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert got[i][:5] == (*[sum(s[0] == k for s in spans) for k in jobs.COUNTED_KINDS], sha(",".join(listed)))
        every = [s for s in got[i][5].split(",") if s]
        assert set(listed) <= set(every) and len(every) == len(got[i][6])


def test_license_scan(spark, corpus):
    folder, texts, _, _ = corpus
    got = rows(jobs.license_scan(spark, folder), "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels")
    for i, text in texts.items():
        words = re.findall(PLAIN, lower(text))
        places = [(at, label) for phrase, label in PHRASES.items() for at in range(len(words))
                  if words[at:at + len(phrase.split())] == phrase.split()]
        starts, labels = [at for at, _ in places], sorted({label for _, label in places})
        assert got[i][:5] == (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(labels))
        assert set(labels) <= set(got[i][5].split(","))


def test_near_identical_documents(spark, corpus):
    folder, texts, _, _ = corpus
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets[i] = {tuple(words[at:at + 3]) for at in range(max(1, len(words) - 2))} if words else set()
    group = {i: i for i in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    assert len(set(group.values())) < len(group) - 3
    assert rows(jobs.near_identical_documents(spark, folder), "doc_id", "n_shingles", "component_id") == {
        i: (len(sets[i]), group[i]) for i in texts}


def test_benchmark_contamination(spark, corpus):
    folder, texts, items, _ = corpus
    windows = [(item, words[at:at + 10]) for item, text in items for words in [re.findall(PLAIN, lower(text))]
               for at in range(max(1, len(words) - 9)) if words]
    expected = {}
    for i, text in texts.items():
        words, hit, found = re.findall(PLAIN, lower(text)), set(), set()
        for item, window in windows:
            for at in range(len(words) - len(window) + 1):
                if words[at:at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    found.add(item)
        expected[i] = (len(words), len(hit), len(found), sha(",".join(sorted(found))), bool(hit))
    assert sum(r[4] for r in expected.values()) >= 3
    assert rows(jobs.benchmark_contamination(spark, folder), "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == expected


def test_every_document_is_mixed_in_and_keeps_its_lines(spark, corpus):
    folder, texts, _, _ = corpus
    assert {r.doc_id for r in jobs.source_mixture(spark, folder).collect()} == set(texts)
    left = rows(jobs.deduplicated_lines(spark, folder), "doc_id", "text", "n_removed")
    first = {}
    for i in sorted(texts):
        first.setdefault(tuple(lower(texts[i]).split()), i)
    assert set(left) == set(texts) and left[206] == ("short", 0) and left[207] == ("", 1) and left[203][0] is None
    assert all(left[i][1] == 1 for i in texts if texts[i] and texts[i].split() and first[tuple(lower(texts[i]).split())] < i)
