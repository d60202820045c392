"""The day loader and the streams over its table: exactly once across stops, crashes and late arrivals."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from retail_lens.streaming import incremental, jobs
from retail_lens.streaming.incremental import land_lines, landed_stream, load_landed_lines
from retail_lens.streaming.refunds import read_checked_refunds, start_refund_check

SCHEMA = "order_id string, line_no int, order_datetime timestamp_ntz, ingested_at timestamp_ntz, value double"


def at(day, hour=10):
    return dt.datetime(2024, 1, day, hour)


# Made-up arrivals for the test.
ROWS = [
    ("a", 1, at(1), at(1, 11), 1.0),
    ("a", 1, at(1), at(1, 11), 1.0),       # exact copy
    ("a", 1, at(1), at(3, 9), 1.0),        # re-delivered two days later
    ("b", 1, None, at(2, 8), 2.0),         # undated line
    ("c", 2, at(30), at(2, 23), None),     # loaded before its purchase time
    ("d", 1, at(1), at(4, 1), 4.0),
]


@pytest.fixture()
def source(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def rows(df):
    return sorted(tuple(r) for r in df.select("order_id", "line_no", "order_datetime", "ingested_at",
                                              "value").collect())


def target_folder():
    return tempfile.mkdtemp(prefix="lines-") + "/t"


def test_restarts_load_everything_once_and_late_lines_too(spark, source):
    target = target_folder()
    land_lines(source, f"{target}/landing", until=dt.date(2024, 1, 3))
    loaded = load_landed_lines(spark, f"{target}/landing", target, source.schema)
    assert rows(loaded) == rows(source.where(F.to_date("ingested_at") < dt.date(2024, 1, 3)))
    land_lines(source, f"{target}/landing", since=dt.date(2024, 1, 3))
    late = spark.createDataFrame([ROWS[0], ("e", 1, at(2), at(1, 23), 5.0)], SCHEMA)  # of a day that is loaded
    land_lines(late, f"{target}/landing")
    for _ in range(2):
        loaded = load_landed_lines(spark, f"{target}/landing", target, source.schema)
        assert rows(loaded) == rows(source.union(late))
    table = spark.read.parquet(f"{target}/lines")
    assert {r[0] for r in table.select("purchase_month").distinct().collect()} == {"2024-01", None}


def test_a_stop_inside_a_batch_neither_loses_nor_doubles_lines(spark, source, monkeypatch):
    target = target_folder()
    land_lines(source, f"{target}/landing")
    sink = jobs.batch_folder_sink(f"{target}/lines", partition_by=["purchase_month"])

    def dies(batch, batch_id):
        sink(batch, batch_id)
        if batch_id == 1:
            raise RuntimeError("stopped after writing, before the progress was recorded")

    with monkeypatch.context() as patch:
        patch.setattr(incremental, "batch_folder_sink", lambda *args, **kwargs: dies)
        with pytest.raises(Exception):
            load_landed_lines(spark, f"{target}/landing", target, source.schema)
    assert rows(load_landed_lines(spark, f"{target}/landing", target, source.schema)) == rows(source)


def test_a_restarted_stream_counts_each_line_once(spark, source):
    target = target_folder()
    for since, until in [(None, dt.date(2024, 1, 2)), (dt.date(2024, 1, 2), None)]:
        land_lines(source, f"{target}/landing", since, until)
        stream = landed_stream(spark, f"{target}/landing", source.schema).withColumnRenamed("value", "line_value_aed")
        jobs.start_hourly_revenue(stream, f"{target}-sink", f"{target}-checkpoint")
    got = {r.window_start: (r.lines, r.revenue) for r in jobs.read_hourly_revenue(spark, f"{target}-sink").collect()}
    assert got == {at(1): (4, 7.0), at(30): (1, 0.0)}


def test_a_key_is_kept_when_files_appear_out_of_order(spark):
    folder = target_folder()
    schema = "order_id string, line_no int, ingested_at timestamp_ntz, sku_id string, line_value_aed double"
    for lines in [[("a", 1, at(3), "s", 1.0)], [("b", 1, at(2), "s", 2.0), ("a", 1, at(1), "s", 1.0)]]:
        spark.createDataFrame(lines, schema).write.mode("append").parquet(folder)
        jobs.start_dedupe(spark.readStream.schema(schema).parquet(folder), f"{folder}-sink", f"{folder}-checkpoint")
    got = jobs.read_batch_rows(spark, f"{folder}-sink", jobs.DEDUPED_SCHEMA).collect()
    assert sorted((r.order_id, r.ingested_at) for r in got) == [("a", at(3)), ("b", at(2))]


@pytest.mark.parametrize("sales_first", [True, False])
def test_refunds_are_matched_however_the_streams_interleave(spark, sales_first):
    folder = target_folder()
    # Made-up sales and refunds for the test.
    sales = [("a", 1, at(1), 10.0), ("a", 1, at(1), 10.0), ("a", 1, at(5), 4.0), ("b", 1, at(2), float("nan")), ("c", 1, at(9), 3.0)]
    refunds = [(1, "a", 1, at(3), "return", 9.0), (2, "a", 1, at(6), "return", 9.0), (2, "a", 1, at(6), "return", 9.0),
               (3, "b", 1, at(6), "return", 1.0), (4, "c", 1, at(8), "return", 1.0), (5, "c", 1, at(9), "void", None),
               (6, "a", 1, at(5) + dt.timedelta(hours=720), "return", 4.0),
               (7, "a", 1, at(5) + dt.timedelta(hours=720, microseconds=1), "return", 4.0)]
    parts = {"sales": (sales, "order_id string, line_no int, ingested_at timestamp_ntz, line_value_aed double"),
             "corrections": (refunds, "correction_id bigint, order_id string, line_no int, corrected_at timestamp_ntz, "
                                      "action string, return_value_aed double")}
    spark.createDataFrame([], parts["corrections"][1]).write.parquet(f"{folder}/corrections")
    spark.createDataFrame([], parts["sales"][1]).write.parquet(f"{folder}/sales")
    for name in ["sales", "corrections"] if sales_first else ["corrections", "sales"]:
        spark.createDataFrame(*parts[name]).write.mode("append").parquet(f"{folder}/{name}")
        streams = [spark.readStream.schema(parts[n][1]).parquet(f"{folder}/{n}") for n in ("corrections", "sales")]
        start_refund_check(*streams, f"{folder}/sink", f"{folder}/checkpoint")
    got = {r.correction_id: (r.sale_ingested_at, r.status) for r in read_checked_refunds(spark, f"{folder}/sink").collect()}
    assert got == {1: (at(1), "ok"), 2: (at(5), "too_high"), 3: (at(2), "unknown"), 4: (None, "no_recent_sale"),
                   6: (at(5), "ok"), 7: (None, "no_recent_sale")}


def test_prepared_lines_go_to_the_named_folder(spark, small_dir):
    from retail_lens.plans.lines import prepare_lines
    target = tempfile.mkdtemp(prefix="prepared-") + "/t"
    out = prepare_lines(spark, small_dir, target)
    written = spark.read.parquet(target)
    assert out.count() == written.count() and "age_group" in written.columns and "order_date" in written.columns
