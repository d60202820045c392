"""The WARC archive's round trip and the weights that a mixture reaches."""

import collections
import gzip
import hashlib
import os
import tempfile

from retail_lens.llm.mixture import mix_sources
from retail_lens.llm.warc_archive import export_warc, read_archive, write_archive

# Made-up pages for the test: long and short copies, NULLs, line breaks that look like a record's end.
LONG = "<p>ü\r\n\r\n" + "x" * 200
PAGES = [(5, "http://a.example/1", LONG), (2, None, LONG), (9, "http://a.example/\n2", LONG), (1, "u", "short"), (3, "u", "short"),
         (4, "u", None), (6, "u", "")]


def test_archive_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="archive-")
    write_archive(spark.createDataFrame(PAGES, "page_id bigint, url string, html string"), f"{folder}/a", "2024-01-01T00:00:00Z")
    rows = {r.page_id: r for r in read_archive(spark, f"{folder}/a").collect()}
    for page, _, html in PAGES:
        payload = (html or "").encode()
        assert bytes(rows[page].payload) == payload and rows[page].payload_digest == hashlib.sha256(payload).hexdigest()
    assert {p: (r.record_type, r.refers_to) for p, r in rows.items()} == {
        5: ("revisit", 2), 9: ("revisit", 2), **{p: ("response", None) for p in (1, 2, 3, 4, 6)}}
    assert spark.read.parquet(f"{folder}/a/payloads").count() == 3

    export_warc(read_archive(spark, f"{folder}/a"), f"{folder}/warc")
    found = {}
    for name in os.listdir(f"{folder}/warc"):
        if name.endswith(".gz"):
            data = gzip.open(f"{folder}/warc/{name}").read()
            while data:
                head, _, rest = data.partition(b"\r\n\r\n")
                fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                size = int(fields["Content-Length"])
                assert rest[size:size + 4] == b"\r\n\r\n"
                found[fields["WARC-Record-ID"]] = rest[:size].partition(b"\r\n\r\n")[2]
                data = rest[size + 4:]
    assert len(found) == len(PAGES) and found["<urn:page:2>"] == LONG.encode() and found["<urn:page:5>"] == b""


def test_mixture_repeats_small_sources_up_to_the_limit(spark):
    rows = [(i, "word " * 10, "big" if i % 10 else "small") for i in range(2000)] + [(5000, None, None), (5001, "a b", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string").withColumnRenamed("doc_id", "id")
    used = mix_sources(docs, doc_id="id", max_repeats=2.5).toPandas()
    assert set(used["id"]) == {r[0] for r in rows} and used["mix_order"].between(0, 1).all()
    counts = collections.Counter(used["source"].fillna("none"))
    assert counts["big"] == 1800 and counts["none"] >= 3 and 200 < counts["small"] < 500
    again = mix_sources(docs.repartition(5), doc_id="id", max_repeats=2.5).toPandas()
    assert sorted(again["mix_order"]) == sorted(used["mix_order"])
    assert mix_sources(docs.limit(0), doc_id="id").count() == 0


def test_mixture_reaches_a_target_entropy(spark):
    import math
    rows = [(i, "word", "abcd"[min(i % 16, 3)]) for i in range(1600)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    shares = [n / len(used) for used in [mix_sources(docs, target_entropy=1.0).toPandas()]
              for n in collections.Counter(used["source"]).values()]
    assert abs(-sum(p * math.log(p) for p in shares) - 1.0) < 0.02


def test_mixture_sharpens_weights_and_rejects_unreachable_targets(spark):
    import pytest
    rows = [(i, "word", "abcd"[min(i % 16, 3)], 7) for i in range(1600)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, repeats bigint")
    used = mix_sources(docs, target_entropy=0.3).toPandas()
    assert used["source"].value_counts(normalize=True)["d"] > 0.9 and set(used["repeats"]) == {7}
    with pytest.raises(ValueError):
        mix_sources(docs, target_entropy=-1.0)
