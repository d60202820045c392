"""The executive report and the dashboards of uploaded extracts."""

import math

import duckdb
import pytest

from retail_lens.plans import report
from retail_lens.sources import uploads
from retail_lens.sources.tables import csv_uploads
from tests.compare import _close, duckdb_result


def test_report_reconciles(spark, small_dir):
    rows = report.executive_report_job(spark, small_dir).collect()

    def values(panel, metric):
        return [r.value for r in rows if r.panel == panel and r.metric == metric]

    total, = values("sales_kpis", "total_revenue")
    assert sum(values("monthly_revenue_trend", "value")) == pytest.approx(total)
    assert sum(values("channel_share_with_others", "share_pct")) == pytest.approx(100.0)
    assert max(values("category_pareto", "cumulative_pct")) == pytest.approx(100.0)
    orders = duckdb_result(small_dir, "SELECT count(*) AS n FROM (SELECT DISTINCT order_id, "
                                      "strftime(order_datetime, '%Y-%m'), user_id FROM order_lines "
                                      "WHERE user_id IS NOT NULL AND channel IN ('In-Store POS', 'Online App'))").n[0]
    assert sum(values("order_revenue_histogram", "count")) == orders
    assert len(values("weekday_revenue_profile", "value")) == 7


def test_report_skips_panels_without_columns(spark):
    # Made-up two-column extract for the test: only a department and a sales amount.
    df = spark.createDataFrame([("Grocery", 10.0), ("Bakery", 5.0), ("Grocery", None)], "department string, sales double")
    rows = report.executive_report(df).collect()
    assert {r.panel for r in rows} == {"sales_kpis", "top_departments_by_revenue", "top_contributor_by_dimension"}
    kpis = {r.metric: r.value for r in rows if r.panel == "sales_kpis"}
    assert kpis == {"total_revenue": 15.0, "avg_order_value": 7.5}
    top = [r for r in rows if r.panel == "top_contributor_by_dimension"][0]
    assert (top.key1, top.key2) == ("department", "Grocery")
    assert "**66.7%**" in top.text and top.text.endswith("of sales.")


def test_report_derives_revenue_and_fills_its_matrices(spark):
    # Made-up extract for the test: neither revenue nor customers.
    df = spark.createDataFrame(
        [("o1", "Here", "Web", 2, 5.0), ("o1", "Here", "Web", 1, 3.0), ("o2", "There", "Hyper", 1, 43.0)],
        "order_id string, city string, store_format string, qty int, price double")
    rows = report.executive_report(df).collect()
    assert [r.value for r in rows if r.metric == "total_revenue"] == [56.0]
    cells = {(r.key1, r.key2): r.value for r in rows if r.panel == "city_store_format_matrix"}
    assert cells == {("Here", "Web"): 13.0, ("Here", "Hyper"): 0.0, ("There", "Web"): 0.0, ("There", "Hyper"): 43.0}
    bins = {(int(r.key1), r.metric): r.value for r in rows if r.panel == "order_revenue_histogram"}
    assert len(bins) == 90 and [bins[0, m] for m in ("lower", "upper", "count")] == [13.0, 14.0, 1.0]
    assert [bins[29, m] for m in ("lower", "upper", "count")] == [42.0, 43.0, 1.0]


#: How an extract's fields are called in the panels' SQL.
SQL_NAMES = {"customer_id": "user_id", "unit_price": "unit_price_after_discount_aed", "discount": "discount_aed",
             "revenue": "line_value_aed"}


def test_upload_dashboards_match_the_panels_sql(spark, small_dir):
    """Every extract's figures are those of each panel's own SQL over that extract alone."""
    raw = csv_uploads(spark, small_dir)
    lines = uploads.typed_lines(raw, uploads.resolve_roles(raw)).where("valid").drop("roles").toPandas()
    got = {}
    for r in report.upload_dashboard(spark, small_dir).collect():
        got.setdefault((r.upload_id, r.panel, r.metric), {})[r.key1, r.key2] = r.value
    assert {u for u, _, _ in got} == set(lines.upload_id)
    for upload_id, part in lines.groupby("upload_id"):
        order_lines = part.rename(columns=SQL_NAMES)
        if order_lines.user_id.isna().all():
            order_lines["user_id"] = ""  # customers were not recorded
        con = duckdb.connect()
        con.register("extract", order_lines)
        con.execute("CREATE TABLE order_lines AS SELECT * REPLACE (CAST(user_id AS VARCHAR) AS user_id, "
                    "CAST(order_datetime AS TIMESTAMP) AS order_datetime) FROM extract")
        for (upload, panel, metric), values in got.items():
            if upload != upload_id or panel not in report.PANEL_SQL:
                continue
            # Extracts may have lines without an order; they belong to none.
            sql = report.long_panel_sql(panel, [metric]).replace(
                "user_id IS NOT NULL GROUP BY 1, 2, 3", "user_id IS NOT NULL AND order_id IS NOT NULL GROUP BY 1, 2, 3")
            expected = {(k1, k2): None if v is None or math.isnan(v) else v
                        for _, k1, k2, _, v in con.execute(sql).fetchall()}
            if panel in ("top_contributor_by_dimension", "avg_line_value_by_segment"):  # only the extract's dimensions
                expected = {k: v for k, v in expected.items() if k in values}
            assert set(values) == set(expected), (upload_id, panel, metric)
            assert all(_close(values[k], expected[k]) for k in values), (upload_id, panel, metric)


def test_upload_dashboards_follow_their_headers(spark, tmp_path):
    # Made-up extracts for the test: ages given as groups, and categories without genders or customers.
    raw = [(1, "a.csv", 1, "sex,age group,revenue"), (1, "a.csv", 2, "F,young,5"), (1, "a.csv", 3, "M,old,x"),
           (2, "b.csv", 1, "order_id,category,qty,price"), (2, "b.csv", 2, "o1,Tea,2,4"), (2, "b.csv", 3, "o2,Tea,1,NA"),
           (3, "c.csv", 1, "city,sales"), (3, "c.csv", 2, "Here,many")]
    spark.createDataFrame(raw, "upload_id bigint, file_name string, line_no int, raw_line string").write.parquet(
        f"{tmp_path}/csv_uploads.parquet")
    rows = report.upload_dashboard(spark, str(tmp_path)).collect()
    panels = {u: {r.panel for r in rows if r.upload_id == u} for u in (1, 2, 3)}
    assert panels[1] == {"sales_kpis", "gender_age_revenue"} and not panels[3]
    assert panels[2] == {"sales_kpis", "price_quantity_fit", "top_categories_by_units", "top_categories_by_revenue",
                         "category_pareto", "top_contributor_by_dimension", "order_revenue_histogram",
                         "order_units_histogram"}
    assert [(r.key1, r.key2, r.value) for r in rows if r.panel == "gender_age_revenue"] == [("F", "young", 5.0)]
    assert [(r.key2, r.value) for r in rows if r.panel == "top_categories_by_revenue"] == [("Tea", 8.0)]
