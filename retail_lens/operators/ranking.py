"""Rankings, shares and Pareto curves over grouped sums.

Every ranking here aggregates first (partial aggregation before the shuffle,
so a hot key costs one row per map task) and only then orders.  Top-N uses
``orderBy(...).limit(n)``, which Spark runs as a per-partition top-N followed
by a merge of at most ``n`` rows per partition; numbering those ``n`` rows with
a window is then a single tiny partition by construction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_lens.functions.columns import col, desc_then_key, revenue, round_half_even_text, sum0


def grouped_sums(df: DataFrame, key: str, measure: str | Column, value: str = "value") -> DataFrame:
    """``(key, value)`` with value the sum of ``measure`` per key, 0 over no values."""
    return df.groupBy(key).agg(sum0(col(measure)).alias(value))


def number_top(top: DataFrame, key: str, value: str) -> DataFrame:
    """Add ``rank`` 1.. to an already limited result (at most a few rows)."""
    order = Window.orderBy(*desc_then_key(value, key))
    return top.withColumn("rank", F.row_number().over(order).cast("int"))


def top_groups(df: DataFrame, key: str, measure: str | Column, n: int = 15,
               value: str = "value") -> DataFrame:
    """The ``n`` groups with the largest sum; NULL key kept as a group.

    Ties go to the smaller key, NULL last.  Returns ``(rank, key, value)``.
    """
    sums = grouped_sums(df, key, measure, value)
    top = sums.orderBy(*desc_then_key(value, key)).limit(n)
    return number_top(top, key, value).select("rank", key, value)


def top_groups_by_units(df: DataFrame, key: str, quantity: str = "quantity", n: int = 15) -> DataFrame:
    """``top_groups`` with units (sum of quantity, negative values included)."""
    ranked = top_groups(df, key, F.col(quantity).cast("bigint"), n, value="units")
    return ranked.select("rank", key, F.col("units").cast("bigint").alias("units"))


def top_contributor(df: DataFrame, key: str, measure: str | Column,
                    measure_name: str = "line_value_aed") -> DataFrame:
    """The largest group and its share of all groups; NULL keys dropped.

    One row ``(key, value, share_pct, note)``.  The note is the caption
    sentence of the dashboard; share is 0 when the total is 0, and a
    breakdown with no groups gives NULLs and a "no data" note.
    """
    sums = grouped_sums(df.where(F.col(key).isNotNull()), key, measure)
    return _contributor_row(sums.withColumnRenamed(key, "key"), measure_name)


def _contributor_row(sums: DataFrame, measure_name: str, extra_keys: list[str] | None = None) -> DataFrame:
    extra_keys = extra_keys or []
    best = F.min_by(F.col("key"), F.struct(-F.col("value"), F.col("key")))
    agg = (sums.groupBy(*extra_keys)
           .agg(best.alias("key"), F.max("value").alias("value"), F.sum("value").alias("total"),
                F.count("*").alias("groups")))
    share = F.when(F.col("total") == 0, F.lit(0.0)).otherwise(
        F.try_divide(F.col("value") * 100.0, F.col("total")))
    note = F.concat(F.lit("Top contributor: **"), F.col("key"), F.lit("** at **"),
                    round_half_even_text(F.col("share_pct"), 1),
                    F.lit(f"%** of {measure_name}."))
    return (agg.withColumn("share_pct", share.cast("double"))
            .withColumn("note", note)
            .select(*extra_keys, "key", F.col("value").cast("double").alias("value"),
                    "share_pct", "note"))


def top_contributor_by_dimension(df: DataFrame, dimensions: list[str], measure: str | Column,
                                 measure_name: str = "line_value_aed") -> DataFrame:
    """``top_contributor`` for several dimensions in one scan.

    The lines are unpivoted to ``(dimension, key, measure)`` inside the scan
    stage and summed per ``(dimension, key)`` before any shuffle.  A
    dimension without groups still gets its row, with the "no data" note.
    """
    stacked = df.select(
        F.explode(F.array(*[
            F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("key"))
            for d in dimensions])).alias("d"),
        col(measure).alias("m"))
    sums = (stacked.where(F.col("d.key").isNotNull())
            .groupBy(F.col("d.dimension").alias("dimension"), F.col("d.key").alias("key"))
            .agg(sum0("m").alias("value")))
    found = _contributor_row(sums, measure_name, ["dimension"])
    spine = df.sparkSession.createDataFrame([(d,) for d in dimensions], "dimension string")
    empty_note = F.lit("No data available for this breakdown.")
    return (spine.join(F.broadcast(found), "dimension", "left")
            .select("dimension", "key", "value", "share_pct",
                    F.coalesce("note", empty_note).alias("note")))


def leader_vs_runner_up(df: DataFrame, key: str, measure: str | Column,
                        measure_name: str = "line_value_aed") -> DataFrame:
    """Compare the two largest groups; NULL key dropped.

    One row ``(leader, runner_up, ratio, note)`` with
    ``ratio = leader / max(runner_up, 1e-9)``.
    """
    sums = grouped_sums(df.where(F.col(key).isNotNull()), key, measure)
    top2 = number_top(sums.orderBy(*desc_then_key("value", key)).limit(2), key, "value")
    pivot = top2.agg(
        F.max(F.when(F.col("rank") == 1, F.col(key))).alias("leader"),
        F.max(F.when(F.col("rank") == 2, F.col(key))).alias("runner_up"),
        F.max(F.when(F.col("rank") == 1, F.col("value"))).alias("v1"),
        F.max(F.when(F.col("rank") == 2, F.col("value"))).alias("v2"))
    ratio = F.when(F.col("runner_up").isNotNull(),
                   F.col("v1") / F.greatest(F.col("v2"), F.lit(1e-9)))
    note = (F.when(F.col("leader").isNull(), F.lit("Insufficient groups to compare."))
            .when(F.col("runner_up").isNull(),
                  F.concat(F.col("leader"), F.lit(f" is the only group with measurable {measure_name}.")))
            .otherwise(F.concat(F.col("leader"), F.lit(" outperforms "), F.col("runner_up"),
                                F.lit(" by "), round_half_even_text(F.col("ratio"), 2),
                                F.lit(f"× on {measure_name}."))))
    return (pivot.withColumn("ratio", ratio.cast("double"))
            .select("leader", "runner_up", "ratio", note.alias("note")))


def top_groups_split(df: DataFrame, key: str, segment: str, measure: str | Column,
                     n: int = 12) -> DataFrame:
    """Sums per ``key`` x ``segment`` for the ``n`` keys with the largest totals.

    NULL keys are dropped, NULL segments kept (they count toward the total).
    The totals are re-aggregated from the cells, and the kept keys (at most
    ``n`` rows) are broadcast into a semi join.
    """
    cells = (df.where(F.col(key).isNotNull())
             .groupBy(key, segment).agg(sum0(col(measure)).alias("value")))
    totals = cells.groupBy(key).agg(F.sum("value").alias("total"))
    kept = totals.orderBy(*desc_then_key("total", key)).limit(n).select(key)
    return (cells.join(F.broadcast(kept), key, "left_semi")
            .select(key, segment, F.col("value").cast("double").alias("value")))


def pareto(df: DataFrame, key: str, measure: str | Column, n: int = 25) -> DataFrame:
    """Top ``n`` groups with the running percentage of the top-``n`` subtotal.

    The last row is always 100 (NULL when the subtotal is 0).
    """
    ranked = top_groups(df, key, measure, n)
    running = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    pct = F.try_divide(F.sum("value").over(running) * 100.0, F.sum("value").over(whole))
    return ranked.select("rank", key, F.col("value").cast("double").alias("value"),
                         F.when(F.sum("value").over(whole) != 0, pct).cast("double").alias("cumulative_pct"))


def share_with_others(df: DataFrame, key: str, measure: str | Column, n: int = 8) -> DataFrame:
    """Top ``n`` groups plus an ``Others`` row, as shares of the grand total.

    ``Others`` is always present: the sum of the groups outside the top, 0
    when there are none.  ``is_others`` tells it from a real group called
    "Others".  Returns ``(rank, key, is_others, value, share_pct)``.
    """
    sums = grouped_sums(df, key, measure).withColumn("key", F.col(key).cast("string"))
    top = number_top(sums.orderBy(*desc_then_key("value", "key")).limit(n), "key", "value")
    rest = sums.join(F.broadcast(top.select(F.col("key").alias("top_key"))),
                     sums["key"].eqNullSafe(F.col("top_key")), "left_anti")
    others = rest.agg(sum0("value").alias("value"))
    top_count = top.select(F.count("*").alias("c"))
    others_row = others.select(
        (F.lit(top_count.scalar()) + 1).cast("int").alias("rank"), F.lit("Others").alias("key"),
        F.lit(True).alias("is_others"), F.col("value").cast("double").alias("value"))
    rows = top.select("rank", "key", F.lit(False).alias("is_others"),
                      F.col("value").cast("double").alias("value")).unionByName(others_row)
    total = sums.agg(F.sum("value")).scalar()
    share = F.when(total != 0, F.try_divide(F.col("value") * 100.0, total))
    return rows.withColumn("share_pct", share.cast("double"))


def top_n_per_group(df: DataFrame, group: str, key: str, measure: str | Column, n: int = 10) -> DataFrame:
    """The ``n`` keys with the largest sums inside each group (ties to the smaller key).

    Keys and groups with NULL are dropped.  The window runs over the
    aggregated ``(group, key)`` sums, never over raw lines, and Spark bounds
    it with a per-partition group limit before the shuffle.
    """
    sums = (df.where(F.col(group).isNotNull() & F.col(key).isNotNull())
            .groupBy(group, key).agg(sum0(col(measure)).alias("value")))
    w = Window.partitionBy(group).orderBy(F.desc("value"), F.asc(key))
    return (sums.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= n)
            .select(group, "rank", key, F.col("value").cast("double").alias("value")))


def catalog_segments(lines: DataFrame, catalog: DataFrame, core_share: float = 0.8) -> DataFrame:
    """Catalog products ranked by revenue, sold or not, with their segment.

    ``core`` products are those before which less than ``core_share`` of all revenue is earned, the
    first always; other sold ones are ``tail``, the rest ``unsold``.  Windows run over the catalog,
    whose size does not grow with sales.
    """
    sales = lines.where(F.col("sku_id").isNotNull()).groupBy("sku_id").agg(
        F.round(F.coalesce(F.sum(revenue()), F.lit(0.0)), 2).alias("revenue"),
        F.coalesce(F.sum(F.col("quantity").cast("bigint")), F.lit(0)).alias("units"),
        F.max("order_datetime").alias("last_sold_at"), F.lit(True).alias("sold"))
    products = catalog.select("sku_id").join(sales, "sku_id", "left").fillna({"revenue": 0.0, "units": 0})
    order = Window.orderBy(F.desc("revenue"), "sku_id")
    ranked = products.withColumns({
        "rank": F.row_number().over(order).cast("int"),
        "upto": F.sum("revenue").over(order.rowsBetween(Window.unboundedPreceding, 0)),
        "total": F.sum("revenue").over(Window.partitionBy())})
    core = (F.col("rank") == 1) | (F.col("upto") - F.col("revenue") < core_share * F.col("total"))
    return ranked.select(
        "sku_id", "revenue", F.col("units").cast("bigint"), "last_sold_at", "rank",
        F.when(F.col("total") != 0, 100 * F.col("upto") / F.col("total")).alias("cumulative_pct"),
        F.when(F.col("sold").isNull(), "unsold").when(core, "core").otherwise("tail").alias("segment"))


def digest(df: DataFrame, dimensions: list[str], measure: str | Column, n: int = 5) -> DataFrame:
    """Top ``n`` groups by summed ``measure`` for each dimension: ``(dimension, rank, key, value)``.

    NULL keys are kept as their own group; ties go to the smaller key, NULL
    last.  One scan: each line is unpivoted into one row per dimension and
    summed per (dimension, key) before the shuffle.
    """
    stacked = df.select(
        F.explode(F.array(*[
            F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("key"))
            for d in dimensions])).alias("d"),
        col(measure).alias("m"))
    sums = (stacked.groupBy(F.col("d.dimension").alias("dimension"), F.col("d.key").alias("key"))
            .agg(F.coalesce(F.sum("m"), F.lit(0.0)).cast("double").alias("value")))
    w = Window.partitionBy("dimension").orderBy(F.desc("value"), F.asc_nulls_last("key"))
    return (sums.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= n)
            .select("dimension", "rank", "key", "value"))


LONG_SCHEMA = "panel string, key1 string, key2 string, metric string, value double, text string"
