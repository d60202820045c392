"""Physical plans: no Python in the hot path, filters reach the scan, results survive repartitioning."""

import pytest
from pyspark.sql import functions as F

from retail_lens.functions.columns import revenue
from retail_lens.operators import ranking
from retail_lens.plans import dashboard, lines, orders
from retail_lens.sources import tables


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs_in_dashboard_plans(spark, small_dir):
    for job in [dashboard.top_departments_by_revenue, dashboard.gender_age_revenue, dashboard.weekday_hour_matrix,
                dashboard.channel_share_with_others, orders.order_rollup, lines.validate_order_lines]:
        text = plan_text(job(spark, small_dir))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_facet_filter_pushed_to_scan(spark, small_dir):
    text = plan_text(lines.apply_filters(spark, small_dir))
    assert "PushedFilters" in text and "In(city" in text and "EqualTo(channel" in text


def test_projection_pruned_at_scan(spark, small_dir):
    text = plan_text(dashboard.top_departments_by_revenue(spark, small_dir))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "department" in scan and "line_value_aed" in scan and "user_id" not in scan


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    base = tables.order_lines(spark, small_dir)
    a = ranking.top_groups(base, "category", revenue(), 15).collect()
    b = ranking.top_groups(base.repartition(13, "order_id"), "category", revenue(), 15).collect()
    assert [(r.rank, r.category) for r in a] == [(r.rank, r.category) for r in b]
    for x, y in zip(a, b):
        assert abs(x.value - y.value) <= 1e-6 * max(1.0, abs(x.value))


def test_shares_sum_to_total(spark, small_dir):
    base = tables.order_lines(spark, small_dir)
    share = ranking.share_with_others(base, "nationality_group", revenue(), 8).collect()
    total = base.agg(F.sum(revenue())).first()[0]
    assert abs(sum(r.value for r in share) - total) <= 1e-6 * total


def test_report_panels_are_computed_from_sums_alone(spark, small_dir):
    from retail_lens.plans.report import executive_report_panels
    plan = executive_report_panels(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Union" in plan and "FileScan" not in plan  # the lines were read before, once per kind of sum


def test_a_dominant_customer_is_split(spark):
    from retail_lens.operators.orders import first_purchase_flags
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {key: spark.conf.get(key, None) for key in settings}
    # Made-up orders for the test: two thirds of them by one customer.
    orders = spark.range(0, 60_000, 1, 8).selectExpr(
        "string(id) order_id", "if(id % 7 = 0, '2024-01', '2024-02') order_month",
        "if(id % 3 = 0, string(id % 999), 'hot') user_id", "double(id) order_revenue", "id order_units")
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        flags = first_purchase_flags(orders)
        assert len(flags.collect()) == 60_000
        assert "skew=true" in flags._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.mark.parametrize("job", [dashboard.city_store_format_matrix, dashboard.channel_hour_matrix])
def test_matrices_read_the_lines_once(spark, small_dir, job):
    """The sums are checkpointed in one pass, so the final plan reads no table at all."""
    plan = plan_text(job(spark, small_dir))
    assert "FileScan" not in plan and "ExistingRDD" in plan


def test_validated_lines_are_split_without_sorting_them(spark, small_dir, tmp_path):
    lines.validate_order_lines(spark, small_dir, str(tmp_path / "checked"))
    source = tables.order_lines(spark, small_dir)
    both = spark.read.parquet(str(tmp_path / "checked"))
    assert both.count() == source.count() and {r.status for r in both.select("status").distinct().collect()} == {"clean", "quarantine"}
    assert both.where("(status = 'clean') != (size(failed_rules) = 0)").count() == 0
    for status in ("clean", "quarantine"):  # each is a table of its own, which a write that sorts by status does not give
        assert (tmp_path / "checked" / f"status={status}" / "_SUCCESS").exists()


def test_training_data_gets_more_parts_as_it_grows(spark):
    from retail_lens.operators.models import spread_for_training
    rows = spark.range(1000)
    assert spread_for_training(rows, ["id"]).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert spread_for_training(rows, ["id"], rows_per_part=50).rdd.getNumPartitions() == 20


def optimized_text(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_split_by_keys_misses_no_key_and_loses_no_row(spark):
    from retail_lens.operators.keys import key_hash, repeated_keys, split_by_keys

    rows = spark.range(3000).selectExpr("concat('o', id div 3) AS order_id", "cast(id % 3 AS int) AS line_no")
    rows = rows.unionByName(rows.where("order_id < 'o2'")).unionByName(rows.selectExpr("cast(null AS string) AS order_id", "line_no").limit(2))
    several, single = split_by_keys(rows, ["order_id", "line_no"], repeated_keys(rows, ["order_id", "line_no"]))
    assert several.count() + single.count() == rows.count()
    assert single.count() == single.distinct().count() > 2000
    # Keys of another number type are found as well.
    named = spark.createDataFrame([("o7", 1)], "order_id string, line_no bigint")
    found, _ = split_by_keys(rows, ["order_id", "line_no"], named.select(key_hash(["order_id", "line_no"], like=rows).alias("hash")))
    assert ("o7", 1) in {tuple(r) for r in found.collect()}


def test_lines_delivered_once_are_not_shuffled(spark, small_dir):
    from retail_lens.operators.lines import dedupe_lines
    from retail_lens.operators.trusted import trusted_lines
    from retail_lens.sources import tables

    lines = tables.order_lines(spark, small_dir)
    cities = spark.createDataFrame([], "folded string, spelling string")
    trusted = trusted_lines(lines, tables.line_corrections(spark, small_dir), tables.sku_catalog(spark, small_dir),
                            tables.customer_profiles(spark, small_dir), cities)
    for df in [dedupe_lines(lines), trusted]:
        plan = optimized_text(df)
        assert "Join LeftAnti" in plan and "Window" in plan[:plan.index("Join LeftSemi")]


def test_recommendations_are_compared_where_they_arise(spark, small_dir):
    from retail_lens.plans.baskets import customer_sku_recommendations

    before_any_shuffle = plan_text(customer_sku_recommendations(spark, small_dir)).split("Exchange hashpartitioning")[0]
    assert "Window" in before_any_shuffle and "Generate inline" in before_any_shuffle


def test_column_profile_gathers_few_columns_at_a_time(spark):
    from retail_lens.operators.quality import column_profile

    df = spark.range(20).selectExpr(*[f"id % {i + 1} AS c{i}" for i in range(12)])
    profile = column_profile(df)
    assert optimized_text(profile).count("Generate posexplode") == 3
    assert {r.column_name: r.distinct_values for r in profile.collect()} == {f"c{i}": i + 1 for i in range(12)}
