"""Queries whose answer is approximate or learned, checked against brute force or held-out data."""

import math

import numpy as np
import pytest

from retail_lens.plans import models, orders
from tests.compare import duckdb_result


def test_approx_unique_customers_within_5_percent(spark, small_dir):
    exact = duckdb_result(small_dir, "SELECT strftime(order_datetime, '%Y-%m') AS m, count(DISTINCT user_id) AS n "
                                     "FROM order_lines WHERE user_id IS NOT NULL GROUP BY 1")
    truth = {r.m: r.n for r in exact.itertuples()}
    got = {r.order_month: r.customers for r in orders.approx_unique_customers_by_month(spark, small_dir).collect()}
    assert set(got) == {k if isinstance(k, str) else None for k in truth}
    for month, n in truth.items():
        key = month if isinstance(month, str) else None
        assert abs(got[key] - n) <= 0.05 * n


def test_approx_quantiles_rank_bound(spark, small_dir):
    values = duckdb_result(small_dir, "SELECT coalesce(sum(CASE WHEN lower(CAST(line_value_aed AS VARCHAR)) "
                                      "LIKE '%nan%' THEN NULL ELSE line_value_aed END), 0) AS v "
                                      "FROM order_lines GROUP BY order_id")["v"].sort_values().to_numpy()
    n = len(values)
    for row in orders.approx_order_value_quantiles(spark, small_dir).collect():
        target = math.ceil(row.p * n)
        ranks = np.nonzero(np.isclose(values, row.order_revenue))[0] + 1
        assert len(ranks) and min(abs(ranks - target)) <= 0.01 * n + 1


def test_approx_top_skus_against_exact_counts(spark, small_dir):
    exact = duckdb_result(small_dir, "SELECT sku_id, count(*) AS n FROM order_lines WHERE sku_id IS NOT NULL "
                                     "GROUP BY 1 ORDER BY n DESC, sku_id")
    counts = dict(zip(exact.sku_id, exact.n))
    total = int(exact.n.sum())
    got = orders.approx_top_skus(spark, small_dir).orderBy("rank").collect()
    assert len(got) == min(20, len(counts))
    for r in got:
        assert abs(r.lines - counts[r.sku_id]) <= 0.001 * total
    twentieth = sorted(counts.values(), reverse=True)[min(20, len(counts)) - 1]
    must = {s for s, c in counts.items() if c > twentieth + 0.002 * total}
    assert must <= {r.sku_id for r in got}


def test_segments_cover_every_customer(spark, small_dir):
    seg = models.customer_segments_kmeans(spark, small_dir)
    customers = duckdb_result(small_dir, "SELECT count(DISTINCT user_id) AS n FROM order_lines").n[0]
    rows = seg.collect()
    assert len(rows) == customers and len({r.user_id for r in rows}) == customers
    assert {r.segment for r in rows} <= set(range(5))
    spend = {}
    for r in rows:
        spend.setdefault(r.segment, []).append(r.monetary)
    means = [np.mean(spend[s]) for s in sorted(spend) if s < 4]
    assert means == sorted(means, reverse=True)


def test_segments_do_not_depend_on_partitioning(spark, small_dir):
    from retail_lens.operators.models import segment_customers
    from retail_lens.sources.tables import order_lines
    lines = order_lines(spark, small_dir)
    one, two = (segment_customers(x).select("user_id", "segment") for x in (lines, lines.repartition(7)))
    assert one.exceptAll(two).count() == 0


def test_return_scores_find_a_known_signal(spark, small_dir):
    from pyspark.sql import functions as F
    from retail_lens.operators.models import return_scores
    from retail_lens.sources.tables import order_lines
    # Made-up labels for the test: lines of one channel are returned.
    lines = order_lines(spark, small_dir).withColumn("returned", (F.coalesce("channel", F.lit("")) == "Web").cast("int"))
    rows = return_scores(lines).collect()
    assert rows and rows[0].test_auc > 0.95
    assert all((r.score > 0.5) == (r.returned == 1) for r in rows)


def test_forecast_matches_least_squares(spark, small_dir):
    got = models.monthly_revenue_forecast(spark, small_dir).collect()
    monthly = duckdb_result(small_dir, "SELECT department, year(order_datetime) * 12 + month(order_datetime) - 1 AS m, "
                                       "coalesce(sum(CASE WHEN lower(CAST(line_value_aed AS VARCHAR)) LIKE '%nan%' "
                                       "THEN NULL ELSE line_value_aed END), 0) AS v FROM order_lines "
                                       "WHERE order_datetime IS NOT NULL AND department IS NOT NULL GROUP BY 1, 2")
    for dept, part in monthly.groupby("department"):
        slope, intercept = np.polyfit(part.m.astype(float), part.v.astype(float), 1)
        last = part.m.max()
        mine = sorted((r.order_month, r.forecast) for r in got if r.department == dept)
        assert len(mine) == 3
        expected = max(intercept + slope * (last + 1), 0.0)
        assert mine[0][1] == pytest.approx(expected, rel=1e-6, abs=1e-6)


def test_watermarked_stream_matches_brute_force(spark, small_dir):
    """Replay in two halves: late lines are judged against the first half's watermark,
    and only windows closed by the final watermark are emitted."""
    import pandas as pd
    from retail_lens.plans import arrivals

    lines = duckdb_result(small_dir, "SELECT order_datetime, ingested_at, CASE WHEN lower(CAST(line_value_aed AS "
                                     "VARCHAR)) LIKE '%nan%' THEN NULL ELSE line_value_aed END AS v FROM order_lines")
    days = sorted(lines.ingested_at.dt.normalize().unique())
    mid = days[len(days) // 2]
    dated = lines[lines.order_datetime.notna()]
    first = dated[dated.ingested_at < mid]
    second = dated[dated.ingested_at >= mid]
    delay = pd.Timedelta(days=2)
    mark1 = first.order_datetime.max() - delay
    kept = pd.concat([first, second[second.order_datetime >= mark1]])
    mark2 = dated.order_datetime.max() - delay
    kept = kept.assign(start=kept.order_datetime.dt.floor("h"))
    expected = kept.groupby("start").agg(lines=("v", "size"), revenue=("v", "sum")).reset_index()
    expected = expected[expected.start + pd.Timedelta(hours=1) <= mark2]
    got = {r.window_start: (r.lines, r.revenue)
           for r in arrivals.streaming_watermarked_hourly_revenue(spark, small_dir).collect()}
    want = {pd.Timestamp(r.start).to_pydatetime(): (r.lines, r.revenue) for r in expected.itertuples()}
    assert set(got) == set(want)
    for k, (n, rev) in want.items():
        assert got[k][0] == n and got[k][1] == pytest.approx(rev, rel=1e-9, abs=1e-6)
