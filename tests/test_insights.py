"""Explanations and summaries on rows with known answers, and their promises over whole tables."""

import datetime as dt
import itertools
import random

import pytest

from retail_lens.operators import baskets, insights, summaries
from retail_lens.plans import insights as jobs
from tests.compare import duckdb_result


def test_revenue_parts_explain_the_change(spark):
    rows = [("d", "a", 2023, 2, 20.0), ("d", "a", 2024, 3, 45.0), ("d", "b", 2023, 8, 8.0), ("d", "b", 2024, 8, 8.0),
            ("d", "new", 2024, 1, 7.0), ("d", "gone", 2023, 1, 4.0), (None, "a", 2023, 1, 5.0), ("d", "a", 2022, 9, 9.0)]
    lines = spark.createDataFrame([(d, s, dt.datetime(y, 5, 1), q, v) for d, s, y, q, v in rows],
                                  "department string, sku_id string, order_datetime timestamp_ntz, quantity int, line_value_aed double")
    got = {r.department: r for r in insights.revenue_drivers(lines, 2023, 2024).collect()}
    assert tuple(got["d"])[1:] == (32.0, 60.0, 15.0, 2.8, 7.2, 7.0, -4.0)
    assert tuple(got[None])[1:] == (5.0, 0.0, 0.0, 0.0, 0.0, 0.0, -5.0)


def test_customers_who_could_not_return_yet_are_no_loss(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    rows = [("u1", "1", day(1), "Web"), ("u1", "1", day(1), "App"), ("u1", "2", day(4), "Web"), ("u2", "3", day(1), "App"),
            ("u3", "4", day(9), "App"), ("u4", "5", day(1), "App"), ("u4", "6", day(8), None), (None, "7", day(30), "App")]
    lines = spark.createDataFrame(rows, "user_id string, order_id string, order_datetime timestamp_ntz, channel string")
    got = sorted(tuple(r) for r in insights.second_purchase_curve(lines).collect())
    assert [r[:4] for r in got] == [("App", 3, 3, 1), ("App", 7, 2, 1)]
    assert [r[4] for r in got] == pytest.approx([1 / 3, 2 / 3])


def test_missing_deliveries_are_unusual(spark):
    days = [dt.datetime(2024, 1, 1) + dt.timedelta(days=i) for i in range(70)]
    rows = [("d", day, 100.0 + day.day % 3) for day in days if day != days[30]] + [("d", days[40], 900.0), ("d", days[0], None)]
    lines = spark.createDataFrame(rows, "department string, order_datetime timestamp_ntz, line_value_aed double")
    got = {(r.order_date, r.direction, r.revenue) for r in insights.unusual_days(lines).collect()}
    assert {(days[30].date(), "low", 0.0), (days[40].date(), "high", 900.0 + 100 + days[40].day % 3)} <= got


def test_customer_ranges_lie_near_the_exact_numbers(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        exact = duckdb_result(folder, """
            WITH m AS (SELECT DISTINCT strftime(order_datetime, '%Y-%m') AS m, user_id FROM order_lines
                       WHERE user_id IS NOT NULL AND order_datetime IS NOT NULL), k AS (SELECT DISTINCT m FROM m)
            SELECT a.m, b.m, count(DISTINCT user_id) FROM k a JOIN k b ON a.m <= b.m JOIN m ON m.m BETWEEN a.m AND b.m GROUP BY 1, 2""")
        got = {(r.from_month, r.to_month): r.customers for r in jobs.customers_by_month_range(spark, folder).collect()}
        assert len(got) == len(exact)
        assert all(abs(got[a, b] - n) <= 0.05 * n for a, b, n in exact.itertuples(index=False))


def test_audit_sample_stands_for_all_revenue(spark, small_dir):
    lines = jobs.apply_corrections(jobs.dedupe_lines(jobs.tables.order_lines(spark, small_dir), with_copies=False),
                                   jobs.tables.line_corrections(spark, small_dir)).select(jobs.revenue().alias("v")).where("v > 0")
    values = [r.v for r in lines.collect()]
    drawn = jobs.revenue_audit_sample(spark, small_dir).collect()
    threshold = min(r.represents_aed for r in drawn)
    assert len({(r.order_id, r.line_no) for r in drawn}) == 1000 < len(values)
    assert sum(r.line_value_aed > threshold for r in drawn) == sum(v > threshold for v in values)
    assert abs(sum(r.represents_aed for r in drawn) / sum(values) - 1) < 0.15
    few = spark.createDataFrame([("a", 5.0), ("b", 0.0), ("c", None), ("d", 1.0)], "k string, v double")
    assert {tuple(r) for r in summaries.value_sample(few, "v", ["k"], 2).collect()} == {("a", 5.0, 5.0), ("d", 1.0, 1.0)}


def plain_patterns(rows, support):
    """Every chain of different products, tried one by one on each customer's dates."""
    dates = {}
    for user, day, sku in rows:
        if user and day and sku:
            dates.setdefault(user, {}).setdefault(sku, set()).add(day.date())

    def shows(bought, chain):
        last = dt.date.min
        for sku in chain:
            last = min((d for d in bought.get(sku, ()) if d > last), default=None)
            if last is None:
                return False
        return True

    skus = {sku for bought in dates.values() for sku in bought}
    counts = {c: sum(shows(b, c) for b in dates.values()) for n in (1, 2, 3, 4) for c in itertools.permutations(sorted(skus), n)}
    return {(" > ".join(c), len(c), n, n / counts[c[:-1]]) for c, n in counts.items() if len(c) > 1 and n >= support * len(dates)}


def test_follow_up_patterns_equal_trying_all_chains(spark):
    rng = random.Random(7)
    rows = [(f"u{rng.randrange(12)}", dt.datetime(2024, 1, rng.randint(1, 6), rng.randrange(24)), rng.choice("aaabcde")) for _ in range(110)]
    rows += [rows[0], (None, rows[0][1], "a"), ("u1", None, "b"), ("u1", rows[0][1], None), ("rare", dt.datetime(2024, 1, 1), "z")]
    lines = spark.createDataFrame(rows, "user_id string, order_datetime timestamp_ntz, sku_id string")
    got = {tuple(r) for r in baskets.follow_up_patterns(lines, min_support=0.3).collect()}
    assert got == plain_patterns(rows, 0.3) and any(r[1] == 3 for r in got)
    assert baskets.follow_up_patterns(lines.limit(0)).count() == 0


def test_customers_who_buy_the_same_every_day_do_not_multiply_follow_up_patterns(spark):
    day = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)
    rows = [(user, day(n), sku) for user in ("u1", "u2", "u3") for n in range(60) for sku in ("bread", "milk")]
    rows += [("u1", day(20), "jam"), ("u2", day(30), "jam"), ("u1", day(40), "tea"), ("u2", day(31), "tea"), ("u3", day(5), "tea")]
    lines = spark.createDataFrame(rows, "user_id string, order_datetime timestamp_ntz, sku_id string")
    got = [tuple(r) for r in baskets.follow_up_patterns(lines, min_support=0.5).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_patterns(rows, 0.5)
    assert ("milk > jam > tea > bread", 4, 2, 1.0) in got


def test_a_close_is_never_changed_by_what_comes_after_it(spark):
    at = lambda month, day=5: dt.datetime(2024, month, day)
    lines = spark.createDataFrame(
        [("o", 1, at(1), at(1), 10.0, 0.0), ("o", 1, at(1), at(3), 12.0, 0.0), ("o", 2, at(1), at(2, 1), 5.0, None), ("o", 2, at(1), at(2, 1), 5.0, None)],
        "order_id string, line_no int, order_datetime timestamp_ntz, ingested_at timestamp_ntz, line_value_aed double, return_value_aed double")
    fixes = spark.createDataFrame([(1, "o", 1, at(2), None, 4.0), (2, "x", 1, at(4), 1.0, 1.0)],
                                  "correction_id bigint, order_id string, line_no int, corrected_at timestamp_ntz, line_value_aed double, return_value_aed double")
    got = sorted(tuple(r) for r in insights.revenue_by_close(lines, fixes).collect())
    assert got == [(dt.date(2024, 2, 1), "2024-01", 1, 10.0, None), (dt.date(2024, 3, 1), "2024-01", 2, 11.0, 1.0),
                   (dt.date(2024, 4, 1), "2024-01", 2, 13.0, 2.0), (dt.date(2024, 5, 1), "2024-01", 2, 13.0, 0.0)]


def test_cube_counts_orders_and_customers_across_groups_without_multiplying_lines(spark):
    at = lambda month: dt.datetime(2024, month, 5)
    rows = [("d1", "Web", "c", at(1), "o1", "u", 1, 2.0), ("d2", "Web", "c", at(1), "o1", "u", 2, 3.0), ("d1", None, "c", at(2), "o2", "u", 1, None),
            ("d1", "Web", "c", at(1), "o3", None, None, 4.0), (None, "Web", "c", None, "o3", None, 1, 1.0)]
    lines = spark.createDataFrame(rows, "department string, channel string, city string, order_datetime timestamp_ntz, "
                                        "order_id string, user_id string, quantity int, line_value_aed double")
    cube = insights.sales_cube(lines)
    got = {tuple(r)[:5]: tuple(r)[5:] for r in cube.collect()}
    assert got["", None, None, None, None] == (5, 10.0, 5, 3, 1)
    assert got["department", "d1", None, None, None] == (3, 6.0, 2, 3, 1) and got["department", None, None, None, None] == (1, 1.0, 1, 1, 0)
    assert got["channel,order_month", None, None, None, "2024-02"] == (1, 0.0, 1, 1, 1)
    assert len(got) == cube.count() and len({k[0] for k in got}) == 16
    expanded = [line for line in cube._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Expand" in line]
    assert expanded and not any("order_id" in line or "user_id" in line for line in expanded)
