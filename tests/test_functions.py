"""Scalar expressions: timestamps, age bands, CSV fields, missing tokens, header roles."""

import datetime as dt

from pyspark.sql import functions as F

from retail_lens.functions.columns import age_band, revenue
from retail_lens.functions.text import csv_fields, null_if_missing, number
from retail_lens.functions.timestamps import parse_timestamp
from retail_lens.sources.roles import resolve_roles
from retail_lens.sources.uploads import spelling_pattern


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first().r


def test_timestamp_formats(spark):
    midnight = dt.datetime(2024, 3, 4)
    for text in ["2024-03-04", "3/4/2024", "3/4/2024 00:00", "Mar 4, 2024", "March 4, 2024"]:
        assert one(spark, parse_timestamp("v"), text) == midnight
    assert one(spark, parse_timestamp("v"), "13/04/2024 10:30") == dt.datetime(2024, 4, 13, 10, 30)
    assert one(spark, parse_timestamp("v"), "04/09/2024 18:29") == dt.datetime(2024, 4, 9, 18, 29)
    assert one(spark, parse_timestamp("v"), "2024-01-02T03:04:05") == dt.datetime(2024, 1, 2, 3, 4, 5)
    assert one(spark, parse_timestamp("v"), "3/4/2024 10:30:15") == dt.datetime(2024, 3, 4, 10, 30, 15)
    for bad in ["junk", "soon", "2024-13-45", None]:
        assert one(spark, parse_timestamp("v"), bad) is None


def test_age_band_edges(spark):
    cases = {0: "<18", 17: "<18", 18: "18-24", 24: "18-24", 64: "55-64", 65: "65+", 120: "65+",
             -1: None, 121: None, None: None}
    for age, band in cases.items():
        assert one(spark, age_band("v"), age, "v int") == band
    assert one(spark, age_band("v"), 17.5, "v double") == "18-24"


def test_revenue_turns_nan_into_null(spark):
    assert one(spark, revenue("v"), float("nan"), "v double") is None
    assert one(spark, revenue("v"), 2.5, "v double") == 2.5


def test_csv_fields_keep_quotes_commas_and_spaces(spark):
    # Made-up CSV line for the test.
    line = 'a," Dubai ","x ""b"", c",,Décor'
    assert one(spark, csv_fields("v"), line) == ["a", " Dubai ", 'x "b", c', "", "Décor"]
    assert one(spark, csv_fields("v"), ",") == ["", ""]


def test_numbers_have_no_suffix(spark):
    assert [one(spark, number(F.col("v")), t) for t in [" 12.5 ", "-1e3", ".5", "12F", "12D", "x", None]] == [
        12.5, -1000.0, 0.5, None, None, None, None]


def test_missing_tokens(spark):
    for token in ["", "NA", "N/A", "null", "NaN", "#N/A", "<NA>"]:
        assert one(spark, null_if_missing(F.col("v")), token) is None
    assert one(spark, null_if_missing(F.col("v")), "-") == "-"


def test_header_roles():
    roles = resolve_roles([" Txn Date ", "Cust-ID", "SEX", "Dept", "Qty", "Price", "Markdown"])
    assert roles["order_datetime"] == " Txn Date " and roles["customer_id"] == "Cust-ID"
    assert roles["gender"] == "SEX" and roles["department"] == "Dept" and roles["quantity"] == "Qty"
    assert roles["unit_price"] == "Price" and roles["discount"] == "Markdown"
    assert resolve_roles(["amount", "revenue"])["line_value"] == "amount"
    whole = resolve_roles(["city_zone", "ad_channel", "promo_used"])
    assert whole["city"] is None and whole["channel"] is None and whole["discount"] is None
    assert resolve_roles(["user_id", "customer_id"])["customer_id"] == "customer_id"
    assert resolve_roles(["user_id"])["customer_id"] == "user_id"


def test_upload_spelling_pattern():
    import re
    pat = re.compile(spelling_pattern(["order date", "date"]))
    assert all(pat.match(h) for h in ["order date", "order_date", "order-date", "orderdate", "date"])
    assert not pat.match("order  date") and not pat.match("order_dates")


def test_parsing_and_calendar_do_not_depend_on_session_zone(spark):
    from retail_lens.functions.columns import hour_start, month_key, wall_clock_instant, weekday_name
    # 02:30 on 10 March 2024 does not exist in Los Angeles (daylight-saving gap).
    df = spark.createDataFrame([("3/10/2024 02:30",), ("2024-03-10 02:30:15",)], "v string")
    cols = [parse_timestamp("v").alias("t")]
    probe = df.select(*cols).select("t", F.hour("t").alias("h"), month_key("t").alias("m"),
                                    weekday_name("t").alias("w"), hour_start("t").alias("s"),
                                    F.unix_micros(wall_clock_instant("t")).alias("u"))
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ["UTC", "America/Los_Angeles", "Asia/Kolkata"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(sorted(tuple(r) for r in probe.collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert results[0] == results[1] == results[2]
    assert results[0][0][0] == dt.datetime(2024, 3, 10, 2, 30) and results[0][0][1] == 2
