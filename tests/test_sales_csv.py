"""CSV ingestion and export: exact round trips, header cleaning, typing and derived features."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from retail_lens.operators.features import derive_line_value, parse_timestamps
from retail_lens.sources.csv_export import export_csv, read_exported
from retail_lens.sources.sales_csv import conform_schema, infer_types, load_sales

# Made-up sales rows for the test, with awkward text on purpose.
ROWS = [
    ("o1", "2024-01-01 09:00:00", "c1", "Décor", " Dubai ", 'a "b", c', 2, 10.0, 1.0),
    ("o2", "3/4/2024 10:30", "c2", "Grocery", "Sharjah", None, 1, 5.5, 0.0),
    ("o3", None, None, "", "NA", "x", None, 2.0, None),
]
SCHEMA = ("order_id string, `Txn Date` string, `Cust-ID` string, Dept string, City string, Brand string, "
          "Qty int, Price double, Markdown double")


def test_export_round_trip_is_exact(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    folder = os.path.join(tempfile.mkdtemp(prefix="export-"), "out")
    export_csv(df, folder)
    back = read_exported(spark, folder, df.schema)
    assert sorted(back.collect(), key=lambda r: r.order_id) == sorted(df.collect(), key=lambda r: r.order_id)


def test_load_sales_resolves_roles_and_derives_revenue(spark):
    df = spark.createDataFrame(ROWS, SCHEMA).withColumnRenamed("Txn Date", " Txn Date ")
    folder = os.path.join(tempfile.mkdtemp(prefix="sales-"), "in")
    df.write.options(header="true", quote='"', escape='"', ignoreLeadingWhiteSpace="false",
                     ignoreTrailingWhiteSpace="false").csv(folder)
    lines, roles = load_sales(spark, folder)
    assert roles["order_datetime"] == "Txn Date" and roles["customer_id"] == "Cust-ID"
    assert roles["quantity"] == "Qty" and roles["discount"] == "Markdown" and roles["line_value"] == "line_value"
    got = {r.order_id: r for r in lines.collect()}
    assert got["o1"]["Txn Date"] == dt.datetime(2024, 1, 1, 9) and got["o1"].hour_of_day == 9
    assert got["o2"]["Txn Date"] == dt.datetime(2024, 3, 4, 10, 30) and got["o2"].day_of_week == "Monday"
    assert got["o1"].line_value == 19.0 and got["o3"].line_value is None
    assert got["o1"].City == " Dubai " and got["o1"].Brand == 'a "b", c' and got["o1"].Dept == "Décor"
    assert got["o3"].City is None and got["o3"].Dept is None


def test_derive_line_value_ignores_text_discount(spark):
    df = spark.createDataFrame([(3, 10.0, 2.0, "2")], "q int, p double, d double, t string")
    assert derive_line_value(df, "q", "p", "d").first().line_value == 28.0
    assert derive_line_value(df, "q", "p", "t").first().line_value == 30.0
    assert derive_line_value(df.withColumn("q", F.lit(None).cast("int")), "q", "p", "d").first().line_value is None


def test_parse_timestamps_strict_and_offsets(spark):
    df = spark.createDataFrame([("2024-01-02T03:04:05+04:00",), (None,)], "t string")
    assert parse_timestamps(df, "t").first().t == dt.datetime(2024, 1, 2, 3, 4, 5)
    bad = spark.createDataFrame([("junk",)], "t string")
    assert parse_timestamps(bad, "t", strict=False).first().t is None
    try:
        parse_timestamps(bad, "t")
        raise AssertionError("expected a parse error")
    except ValueError:
        pass


def test_conform_schema_names_columns_by_role(spark):
    df = spark.createDataFrame([(1, "x", 2.0, "k")], "Qty int, Dept string, `Net Sales` double, note string")
    roles = {"line_value": "Net Sales", "city": None, "quantity": "Qty"}
    got = conform_schema(df, roles, ["note"])
    assert got.columns == ["line_value", "quantity", "note"] and tuple(got.first()) == (2.0, 1, "k")


def test_types_follow_all_values_of_a_column(spark):
    rows = [("1", "1.5", "12F", None, " 7 ", "9" * 19), ("-2", "3", "4", None, None, "1")]
    got = infer_types(spark.createDataFrame(rows, "a string, b string, c string, d string, e string, f string"))
    assert dict(got.dtypes) == {"a": "bigint", "b": "double", "c": "string", "d": "string", "e": "bigint", "f": "double"}


def test_an_export_is_cut_into_files_of_bounded_size(spark, tmp_path):
    folder = str(tmp_path / "export")
    df = spark.range(120_000).coalesce(1)
    export_csv(df, folder)
    assert len(list((tmp_path / "export").glob("part-*"))) == 3
    assert read_exported(spark, folder, df.schema).agg({"id": "sum"}).first()[0] == sum(range(120_000))


def test_infer_types_reads_on_after_the_first_rows(spark, monkeypatch):
    from retail_lens.sources import sales_csv

    monkeypatch.setattr(sales_csv, "FIRST_ROWS", 2)
    rows = [("1", "x", None, "1"), ("2", "3", None, "2"), ("3", "4", "5", "2.5"), ("late text", "5", "6", None)]
    got = infer_types(spark.createDataFrame(rows, "a string, b string, c string, d string").coalesce(1))
    assert [t for _, t in got.dtypes] == ["string", "string", "bigint", "double"]


def test_purchase_times_are_checked_in_the_pass_that_finds_types(spark, tmp_path, monkeypatch):
    from retail_lens.sources import sales_csv

    features, types = sales_csv.engineer_features, []
    monkeypatch.setattr(sales_csv, "engineer_features", lambda df, *args, **kwargs: (
        types.append(dict(df.dtypes)["order_date"]), features(df, *args, **kwargs))[1])
    monkeypatch.setattr(sales_csv, "FIRST_ROWS", 2)

    def loaded(*times, strict=True):
        # Made-up times for the test.
        (tmp_path / "sales.csv").write_text("order_id,order_date\n" + "".join(f"o,{t}\n" for t in times))
        lines, _ = load_sales(spark, str(tmp_path), strict=strict)
        return [(r.order_date, r.order_month) for r in lines.collect()]

    day = dt.date(2024, 3, 4)
    assert loaded("2024-03-04T09:00:00+04:00", "", "3/4/2024 10:30", "2024-03-04") == [(day, "2024-03"), (None, None), *[(day, "2024-03")] * 2]
    assert types == ["timestamp_ntz"]
    assert loaded("", "") == [(None, None)] * 2
    for times in [("2024-03-04", "2024-03-04", "junk"), ("7", "8", "9"), ("7", "8", "2024-03-04")]:
        with pytest.raises(ValueError):
            loaded(*times)
    assert loaded("2024-03-04", "junk", "7", strict=False) == [(day, "2024-03"), (None, None), (None, None)]


def test_loading_is_generated_as_code_that_the_jvm_compiles(spark, small_dir):
    from retail_lens.plans.sales_files import load_sales as load_exported

    plan = load_exported(spark, small_dir)._jdf.queryExecution().executedPlan()
    stages = getattr(getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$").codegenStringSeq(plan)
    sizes = [stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())]
    assert sizes and max(sizes) < 8000  # bytes; larger methods are only interpreted
