"""Operators on a tiny table with hand-derived answers: NULL keys, ties, band edges, empty input."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from retail_lens.operators import matrices, orders, ranking
from retail_lens.operators.filters import apply_filters

SCHEMA = ("order_id string, order_datetime timestamp_ntz, customer_id string, city string, gender string, "
          "age int, quantity int, revenue double")


def ts(text):
    return dt.datetime.fromisoformat(text) if text else None


# Made-up lines for the test: NULL keys, an undated line, an anonymous line, band edges.
ROWS = [
    ("o1", ts("2024-01-01 09:00:00"), "c1", "A", "F", 17, 1, 10.0),
    ("o1", ts("2024-01-01 09:00:00"), "c1", "A", "F", 17, 2, 30.0),
    ("o2", ts("2024-01-20 18:00:00"), "c2", "B", "M", 18, 1, 20.0),
    ("o3", ts("2024-01-27 18:00:00"), "c2", "B", "M", 18, 1, 20.0),
    ("o4", ts("2024-02-05 09:00:00"), "c2", None, "M", 18, 4, 50.0),
    ("o5", ts("2024-02-06 23:00:00"), "c3", "C", None, 121, 1, None),
    ("o6", None, "c4", "D", "F", 0, 3, 5.0),
    ("o7", ts("2024-02-07 00:00:00"), None, "D", "M", 120, None, 15.0),
]


@pytest.fixture(scope="module")
def edge(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_order_rollup_and_flags(edge):
    rolled = orders.order_rollup(edge, customer="customer_id", measure="revenue")
    rows = {r.order_id: (r.order_revenue, r.order_units) for r in rolled.collect()}
    assert len(rows) == 6 and "o7" not in rows
    assert rows["o1"] == (40, 3) and rows["o5"] == (0, 1)
    flags = orders.first_purchase_flags(rolled)
    assert {r.order_id for r in flags.collect() if r.is_new == 0} == {"o4"}
    share = {r.order_month: (r.new_customer_share, r.orders) for r in orders.new_customer_share(flags).collect()}
    assert share == {"2024-01": (1.0, 3), "2024-02": (0.5, 2), None: (1.0, 1)}


def test_pivot_matrix(edge):
    out = {(r.city, r.gender): r.value for r in matrices.pivot_matrix(edge, "city", "gender", "revenue").collect()}
    assert out == {("A", "F"): 40, ("A", "M"): 0, ("B", "F"): 0, ("B", "M"): 40, ("D", "F"): 5, ("D", "M"): 15}


def test_weekday_hour_matrix(edge):
    out = matrices.daypart_matrix(edge, "order_datetime", "revenue").collect()
    assert len(out) == 28
    nulls = {r.day_of_week for r in out if r.value is None}
    assert nulls == {"Thursday", "Friday", "Sunday"} and sum(r.value is None for r in out) == 12


def test_histogram_bins(edge):
    rolled = orders.order_rollup(edge, customer="customer_id", measure="revenue")
    out = orders.histogram(rolled, "order_revenue", 5).orderBy("bin").collect()
    assert [r["count"] for r in out] == [2, 0, 2, 0, 2]
    assert [r.lower for r in out] == [0, 10, 20, 30, 40] and out[-1].upper == 50


def test_histogram_constant_and_empty(spark, empty):
    const = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    rows = orders.histogram(const, "x", 30).collect()
    assert [(r.bin, r.lower, r.upper, r["count"]) for r in rows] == [(0, 3.0, 3.0, 2)]
    assert orders.histogram(empty, "revenue", 30).count() == 0


def test_top_groups_and_contributors(edge):
    top = ranking.top_groups(edge, "city", "revenue", 3).orderBy("rank").collect()
    assert [(r.city, r.value) for r in top] == [(None, 50), ("A", 40), ("B", 40)]
    c = ranking.top_contributor(edge, "city", "revenue").first()
    assert c.key == "A" and c.share_pct == 40.0 and "**40.0%**" in c.note
    lead = ranking.leader_vs_runner_up(edge, "city", "revenue").first()
    assert (lead.leader, lead.runner_up, lead.ratio) == ("A", "B", 1.0) and "1.00×" in lead.note


def test_leader_with_one_and_no_group(spark):
    one = spark.createDataFrame([("A", 5.0)], "city string, revenue double")
    r = ranking.leader_vs_runner_up(one, "city", "revenue").first()
    assert r.runner_up is None and r.ratio is None and r.note.startswith("A is the only group")
    none = spark.createDataFrame([(None, 5.0)], "city string, revenue double")
    assert ranking.leader_vs_runner_up(none, "city", "revenue").first().note == "Insufficient groups to compare."


def test_ratio_against_zero_runner_up(spark):
    df = spark.createDataFrame([("A", 5.0), ("B", 0.0)], "city string, revenue double")
    assert ranking.leader_vs_runner_up(df, "city", "revenue").first().ratio == pytest.approx(5e9)


def test_split_pareto_share(edge):
    split = {(r.city, r.gender): r.value for r in ranking.top_groups_split(edge, "city", "gender", "revenue", 2).collect()}
    assert split == {("A", "F"): 40, ("B", "M"): 40}
    pareto = ranking.pareto(edge, "city", "revenue", 3).orderBy("rank").collect()
    assert [round(r.cumulative_pct, 4) for r in pareto] == [38.4615, 69.2308, 100.0]
    share = ranking.share_with_others(edge, "city", "revenue", 2).orderBy("rank").collect()
    assert [(r.key, r.is_others, r.value) for r in share] == [(None, False, 50), ("A", False, 40), ("Others", True, 60)]
    assert sum(r.value for r in share) == 150


def test_filters(edge):
    assert apply_filters(edge, {"city": ["A", "D"], "gender": ["F"]}).count() == 3
    assert apply_filters(edge, {"city": ["All", "A"]}).count() == 8
    assert apply_filters(edge, {"city": []}).count() == 8
    assert apply_filters(edge, {"no_such_facet": ["x"]}).count() == 8


def test_one_city_alone(edge):
    only_a = edge.where(F.col("city") == "A")
    assert ranking.top_groups(only_a, "city", "revenue").first().value == 40
    assert ranking.top_contributor(only_a, "city", "revenue").first().share_pct == 100.0


def test_column_profile_counts_nulls_nans_and_signed_zero(spark):
    from retail_lens.operators.quality import column_profile
    # Made-up values for the test: NaN, NULL and both signs of zero.
    df = spark.createDataFrame([(0.0, "a"), (-0.0, "a"), (float("nan"), None), (None, "A"), (2.5, "a ")],
                               "x double, t string")
    got = {r.column_name: (r.rows, r.nulls, r.nans, r.distinct_values) for r in column_profile(df).collect()}
    assert got == {"x": (5, 1, 1, 2), "t": (5, 1, 0, 3)}
    empty = {r.column_name: tuple(r)[1:] for r in column_profile(df.limit(0)).collect()}
    assert empty == {"x": (0, 0, 0, 0), "t": (0, 0, 0, 0)}


def test_month_over_month_and_rolling_with_gaps(spark):
    from retail_lens.operators.timeseries import month_over_month, rolling_months
    # Made-up lines for the test: no sales in February, zero revenue in April.
    rows = [("A", dt.datetime(2024, 1, 5), 10.0), ("A", dt.datetime(2024, 3, 1), 30.0),
            ("A", dt.datetime(2024, 4, 2), 0.0), ("A", dt.datetime(2024, 5, 9), 50.0),
            ("B", dt.datetime(2023, 12, 31, 23), 7.0), ("B", dt.datetime(2024, 1, 1), 1.0)]
    df = spark.createDataFrame(rows, "city string, t timestamp_ntz, v double")
    mom = {r.order_month: (r.value, r.prev_value, r.growth_pct) for r in month_over_month(df, "t", "v").collect()}
    assert mom["2024-03"] == (30.0, None, None)
    assert mom["2024-01"] == (11.0, 7.0, pytest.approx(100 * 4 / 7))
    assert mom["2024-05"] == (50.0, 0.0, None)
    roll = {(r.city, r.month): r.rolling_value for r in rolling_months(df, "city", "t", "v", 3).collect()}
    assert roll[("A", "2024-03")] == 40.0 and roll[("A", "2024-05")] == 80.0
    assert roll[("B", "2024-01")] == 8.0 and ("A", "2024-02") not in roll


def test_as_of_profiles(spark):
    from retail_lens.operators.profiles import as_of_profiles
    # Made-up profile versions and lines for the test.
    versions = spark.createDataFrame([
        ("u1", dt.datetime(2024, 1, 1), 30, "Female", "G1", 0, "a.example", "pos"),
        ("u1", dt.datetime(2024, 2, 1), 30, "Female", "G1", 1, "a.example", "app"),
        ("u1", dt.datetime(2024, 2, 1), 31, "Male", "G1", 1, "a.example", "crm import"),
    ], "user_id string, updated_at timestamp_ntz, age int, gender string, nationality_group string, "
       "loyalty_member int, email_domain string, source string")
    lines = spark.createDataFrame([
        ("o1", 1, "u1", dt.datetime(2023, 12, 31)),
        ("o2", 1, "u1", dt.datetime(2024, 1, 15)),
        ("o3", 1, "u1", dt.datetime(2024, 2, 1)),
        ("o4", 1, None, dt.datetime(2024, 2, 1)),
        ("o5", 1, "u1", None),
    ], "order_id string, line_no int, user_id string, order_datetime timestamp_ntz")
    got = {r.order_id: (r.profile_updated_at, r.profile_gender, r.profile_loyalty_member)
           for r in as_of_profiles(lines, versions).collect()}
    assert got["o1"] == (None, None, None)
    assert got["o2"] == (dt.datetime(2024, 1, 1), "Female", 0)
    assert got["o3"] == (dt.datetime(2024, 2, 1), "Male", 1)   # "crm import" sorts after "app"
    assert got["o4"] == (None, None, None) and got["o5"] == (None, None, None)


def test_connected_components_on_a_chain(spark):
    from retail_lens.operators.baskets import connected_components
    names = [f"n{i:02d}" for i in range(20)]
    nodes = spark.createDataFrame([(n,) for n in names + ["z1", "z2"]], "node string")
    # A path n19 - n18 - ... - n00 (many propagation rounds), a separate pair, and an isolated node.
    edges = spark.createDataFrame([(names[i + 1], names[i]) for i in range(19)] + [("z2", "x9")],
                                  "src string, dst string")
    nodes = nodes.unionByName(spark.createDataFrame([("x9",)], "node string"))
    got = {r.node: r.component for r in connected_components(nodes, edges).collect()}
    assert all(got[n] == "n00" for n in names)
    assert got["z2"] == "x9" and got["x9"] == "x9" and got["z1"] == "z1"


def test_frequent_pairs_threshold_and_confidence(spark):
    from retail_lens.operators.baskets import frequent_pairs
    # Made-up baskets for the test: A+B in three orders, A+C in two, a repeated line in o1.
    rows = [("o1", "A"), ("o1", "B"), ("o1", "B"), ("o2", "A"), ("o2", "B"), ("o3", "A"), ("o3", "B"),
            ("o4", "A"), ("o4", "C"), ("o5", "A"), ("o5", "C"), ("o6", None)]
    lines = spark.createDataFrame(rows, "order_id string, sku_id string")
    got = [tuple(r) for r in frequent_pairs(lines, min_orders=3, min_support=0.0005).collect()]
    assert got == [("A", "B", 3, 0.5, 0.6, 1.0)]


def test_dedupe_and_corrections(spark):
    from retail_lens.operators.lines import apply_corrections, dedupe_lines, unmatched_corrections
    # Made-up lines and corrections for the test.
    lines = spark.createDataFrame([
        ("o1", 1, dt.datetime(2024, 1, 1, 10), 0, None, 0.0, 10.0),
        ("o1", 1, dt.datetime(2024, 1, 1, 10), 0, None, 0.0, 10.0),
        ("o1", 1, dt.datetime(2024, 1, 3, 10), 0, None, 0.0, 12.0),
        ("o2", 1, dt.datetime(2024, 1, 2, 10), 0, None, 0.0, 20.0),
    ], "order_id string, line_no int, ingested_at timestamp_ntz, returned int, return_reason string, "
       "return_value_aed double, line_value_aed double")
    corrections = spark.createDataFrame([
        (1, "o1", 1, dt.datetime(2024, 2, 1), "return", 1, "damaged", 12.0, None, "pos"),
        (2, "o1", 1, dt.datetime(2024, 2, 1), "reprice", 0, None, None, 9.0, "app"),
        (3, "o9", 1, dt.datetime(2024, 2, 1), "void", 0, None, None, 0.0, "pos"),
    ], "correction_id bigint, order_id string, line_no int, corrected_at timestamp_ntz, action string, "
       "returned int, return_reason string, return_value_aed double, line_value_aed double, source string")
    base = dedupe_lines(lines)
    got = {r.order_id: (r.line_value_aed, r.copies) for r in base.collect()}
    assert got == {"o1": (12.0, 3), "o2": (20.0, 1)}
    fixed = apply_corrections(base.drop("copies"), corrections)
    rows = {r.order_id: r for r in fixed.collect()}
    assert rows["o1"].last_correction_id == 2 and rows["o1"].line_value_aed == 9.0
    assert rows["o1"].returned == 0 and rows["o1"].return_reason is None and rows["o1"].return_value_aed == 0.0
    assert rows["o2"].last_correction_id is None and rows["o2"].line_value_aed == 20.0
    again = apply_corrections(fixed.drop("last_correction_id"), corrections)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in fixed.collect())
    assert [r.correction_id for r in unmatched_corrections(base, corrections).collect()] == [3]
