"""Every dashboard panel of a table of sales lines, or of each extract in it, as one long table.

Lines are summed over small groups of keys (``KEY_GROUPS``), into orders and in total; all panels are
computed from these three checkpointed results.  Panels can be computed per value of some columns
(``by``), so that one job serves many extracts.

Each row names the fields it ``needs``.  Fields a table lacks are NULL in its lines, and
``supported`` drops the rows that need them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_lens.functions.columns import (
    AGE_BAND_LABELS, hour_of_day, month_key, round_half_even_text, weekday_index)
from retail_lens.operators.aggregates import fit_columns
from retail_lens.session import ensure_checkpoint_dir

#: The columns that ``panel_rows`` reads.
TEXTS = ["order_id", "user_id", "gender", "age_group", "city", "store_format", "department", "category", "brand",
         "channel", "nationality_group"]
NUMBERS = ["quantity", "unit_price", "discount", "revenue"]

#: Keys whose combinations are summed together: few, and enough for every panel.
KEY_GROUPS = [("category", "gender", "age_group"), ("city", "store_format"), ("department", "brand"),
              ("channel", "nationality_group"), ("order_month", "day_index", "hour_of_day"), ("discount",)]
DIMENSIONS = ["department", "category", "city", "brand", "channel", "nationality_group", "store_format"]
TOP_PANELS = {"department": "top_departments_by_revenue", "city": "top_cities_by_revenue",
              "brand": "top_brands_by_revenue", "category": "top_categories_by_revenue"}
SHARE_PANELS = {"channel": "channel_share_with_others", "nationality_group": "nationality_share_with_others"}


def abilities(roles: Column) -> Column:
    """What a table with these roles can show: its fields, and what can be derived from them.

    ``age_band`` stands for bands made from ages, ``no_gender`` for panels that replace those by gender.
    """
    def has(role):
        return F.array_contains(roles, role)

    def when(condition, *names):
        return F.when(condition, F.array(*[F.lit(n) for n in names])).otherwise(F.array().cast("array<string>"))

    return F.concat(roles, when(has("line_value") | (has("quantity") & has("unit_price")), "revenue"),
                    when(~has("gender"), "no_gender"),
                    when(has("age") & ~has("age_group"), "age_band", "age_group"))


def supported(rows: DataFrame, able: Column) -> DataFrame:
    """The rows whose needs are all met."""
    return rows.where(F.size(F.array_except("needs", able)) == 0).drop("needs")


def panel_rows(lines: DataFrame, by: tuple[str, ...] = (), measure_name: str = "revenue") -> DataFrame:
    """Rows ``(*by, panel, key1, key2, metric, value, text, needs)`` of all panels.

    ``lines`` has the columns ``TEXTS``, ``NUMBERS`` (NaN as NULL) and ``order_datetime``.  Lines without
    a customer belong to no order; where customers are not recorded at all, ``user_id`` is a constant.
    ``text`` is the caption of a top contributor, which speaks of ``measure_name``.  Without lines there
    are only the rows of ``sales_kpis``, ``customer_kpis``, the fit and the weekdays.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    cells = _cells(lines, by).checkpoint()
    orders = (lines.groupBy(*by, "order_id", month_key("order_datetime").alias("order_month"), "user_id")
              .agg(F.count("*").alias("n"), _sum0("revenue").alias("revenue"), _sum0("quantity").alias("units"))
              .checkpoint())
    parts = [*_totals(lines, by), *_rankings(cells, by, measure_name), *_pairs(cells, by), *_times(cells, by),
             *_orders(orders, by)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _sum0(c: str | Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0.0))


def _rows(df: DataFrame, by: tuple[str, ...], panel: str | Column, needs: list[str | Column],
          metrics: dict[str, Column | str], key1: str | Column | None = None, key2: str | Column | None = None,
          text: Column | None = None) -> DataFrame:
    def column(c):
        return F.col(c) if isinstance(c, str) else F.lit(c)

    values = F.array(*[F.struct(F.lit(name).alias("metric"), column(v).cast("double").alias("value"))
                       for name, v in metrics.items()])
    return df.select(*by, F.lit(panel).alias("panel"), column(key1).cast("string").alias("key1"),
                     column(key2).cast("string").alias("key2"), F.explode(values).alias("m"),
                     F.lit(text).cast("string").alias("text"), F.array(*[F.lit(n) for n in needs]).alias("needs")
                     ).select(*by, "panel", "key1", "key2", "m.metric", "m.value", "text", "needs")


def _cells(lines: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """Revenue, lines with revenue and units per combination of each key group; keys as text ``a, b, c``."""
    derived = {"order_month": month_key("order_datetime"), "day_index": weekday_index("order_datetime"),
               "hour_of_day": hour_of_day("order_datetime")}

    def entry(keys):
        columns = [derived.get(k, F.col(k)).cast("string") for k in keys] + [F.lit(None).cast("string")] * 2
        return F.struct(F.lit(keys[0]).alias("keys"), *[c.alias(n) for c, n in zip(columns, "abc")])

    return (lines.select(*by, "revenue", "quantity", F.explode(F.array(*[entry(k) for k in KEY_GROUPS])).alias("k"))
            .groupBy(*by, "k.keys", "k.a", "k.b", "k.c")
            .agg(_sum0("revenue").alias("v"), F.count("revenue").alias("n"), _sum0("quantity").alias("units")))


def _totals(lines: DataFrame, by: tuple[str, ...]) -> list[DataFrame]:
    """KPIs, price fit and weekdays, from one aggregate without further keys."""
    price = F.when(F.col("quantity").isNotNull(), F.col("unit_price"))
    day = weekday_index("order_datetime")
    total = lines.groupBy(*by).agg(
        _sum0("revenue").alias("total_revenue"), F.avg("revenue").alias("avg_order_value"),
        _sum0("quantity").alias("total_units"), F.avg("quantity").alias("avg_units_per_order"),
        *fit_columns(F.col("quantity"), price), F.min(price).alias("min_price"), F.max(price).alias("max_price"),
        F.array(*[F.sum(F.when(day == i, F.coalesce("revenue", F.lit(0.0)))) for i in range(7)]).alias("days")
    ).checkpoint()
    days = total.select(*by, F.posexplode("days").alias("day_index", "value"))

    def same(*names):
        return {n: n for n in names}

    return [_rows(total, by, "sales_kpis", ["revenue"], same("total_revenue", "avg_order_value")),
            _rows(total, by, "sales_kpis", ["quantity"], same("total_units", "avg_units_per_order")),
            _rows(total, by, "price_quantity_fit", ["quantity", "unit_price"],
                  same("n", "slope", "intercept", "r2", "min_price", "max_price")),
            _rows(days, by, "weekday_revenue_profile", ["order_datetime", "revenue"], same("value"), "day_index")]


def _rankings(cells: DataFrame, by: tuple[str, ...], measure_name: str) -> list[DataFrame]:
    """Top groups, shares, captions, means and the Pareto curve of single dimensions."""
    names = F.create_map(*[F.lit(x) for keys in KEY_GROUPS[:4] for x in (keys[0], " ".join(keys[:2]))])
    dimension = F.explode(F.arrays_zip(F.split(names[F.col("keys")], " ").alias("name"), F.array("a", "b").alias("key")))
    sums = (cells.where(F.col("keys").isin([keys[0] for keys in KEY_GROUPS[:4]]))
            .select(*by, dimension.alias("d"), "v", "n", "units")
            .where(F.col("d.name").isin(DIMENSIONS))
            .groupBy(*by, F.col("d.name").alias("dimension"), F.col("d.key").alias("key"))
            .agg(F.sum("v").alias("v"), F.sum("n").alias("n"), F.sum("units").alias("units")))
    group = Window.partitionBy(*by, "dimension")
    ranked = sums.select("*", F.row_number().over(group.orderBy(F.desc("v"), F.asc_nulls_last("key"))).alias("rank"),
                         F.row_number().over(group.orderBy(F.desc("units"), F.asc_nulls_last("key"))).alias("unit_rank"),
                         F.sum("v").over(group).alias("total"))
    needs = ["revenue", F.col("dimension")]
    parts = [_rows(ranked.where((F.col("dimension") == d) & (F.col("rank") <= 15)), by, panel,
                   needs + (["no_gender"] if d == "category" else []), {"value": "v"}, "rank", "key")
             for d, panel in TOP_PANELS.items()]

    categories = ranked.where(F.col("dimension") == "category")
    parts.append(_rows(categories.where(F.col("unit_rank") <= 15), by, "top_categories_by_units",
                       ["category", "quantity"], {"units": "units"}, "unit_rank", "key"))
    kept = categories.where(F.col("rank") <= 25)
    whole = F.sum("v").over(group)
    curve = kept.withColumn("pct", F.when(whole != 0, 100 * F.sum("v").over(group.orderBy("rank")) / whole))
    parts.append(_rows(curve, by, "category_pareto", needs, {"value": "v", "cumulative_pct": "pct"}, "rank", "key"))

    share = F.when(F.col("total") != 0, 100 * F.col("v") / F.col("total"))
    for d, panel in SHARE_PANELS.items():
        shared = ranked.where(F.col("dimension") == d)
        others = shared.groupBy(*by, "dimension").agg(
            (F.least(F.count("*"), F.lit(8)) + 1).alias("rank"), F.lit("Others").alias("key"),
            _sum0(F.when(F.col("rank") > 8, F.col("v"))).alias("v"), F.first("total").alias("total"))
        for rows in (shared.where(F.col("rank") <= 8), others):
            parts.append(_rows(rows, by, panel, needs, {"value": "v", "share_pct": share}, "rank", "key"))

    named = F.col("key").isNotNull()
    leaders = ranked.where(F.col("dimension") != "store_format").groupBy(*by, "dimension").agg(
        F.min_by("key", F.when(named, F.col("rank"))).alias("key"), F.max(F.when(named, F.col("v"))).alias("v"),
        F.sum(F.when(named, F.col("v"))).alias("total"))
    leaders = leaders.withColumn("pct", F.when(F.col("total") == 0, 0.0).otherwise(100 * F.col("v") / F.col("total")))
    caption = F.coalesce(F.concat(F.lit("Top contributor: **"), F.col("key"), F.lit("** at **"),
                                  round_half_even_text("pct", 1), F.lit(f"%** of {measure_name}.")),
                         F.lit("No data available for this breakdown."))
    parts.append(_rows(leaders, by, "top_contributor_by_dimension", needs, {"value": "v", "share_pct": "pct"},
                       "dimension", "key", caption))
    means = ranked.where(F.col("dimension").isin("channel", "store_format"))
    parts.append(_rows(means, by, "avg_line_value_by_segment", needs,
                       {"aov": F.when(F.col("n") > 0, F.col("v") / F.col("n"))}, "dimension", "key"))
    return parts


def _pairs(cells: DataFrame, by: tuple[str, ...]) -> list[DataFrame]:
    """Panels over two keys.  Windows run over sums of one table or extract, never over lines."""
    everything = Window.partitionBy(*by)

    split = (cells.where((F.col("keys") == "category") & F.col("a").isNotNull())
             .groupBy(*by, F.col("a").alias("category"), F.col("b").alias("gender")).agg(F.sum("v").alias("value"))
             .withColumn("total", F.sum("value").over(Window.partitionBy(*by, "category")))
             .withColumn("place", F.dense_rank().over(everything.orderBy(F.desc("total"), "category"))))

    cohorts = (cells.where(F.col("keys") == "category")
               .groupBy(*by, F.col("b").alias("gender"), F.col("c").alias("age_group")).agg(F.sum("v").alias("value")))
    seen = cohorts.groupBy(*by, "gender").agg(F.collect_set("age_group").alias("bands"),
                                              F.max(F.col("age_group").isNull()).alias("unknown"))
    bands = F.array_except(F.array(*[F.lit(b) for b in AGE_BAND_LABELS]), F.col("bands"))
    nothing = F.array().cast("array<string>")
    missing = F.concat(bands, F.when(F.col("any_unknown") & ~F.col("unknown"), F.array(F.lit(None).cast("string")))
                       .otherwise(nothing))
    empty = (seen.withColumn("any_unknown", F.max("unknown").over(everything))
             .select(*by, "gender", F.explode(missing).alias("age_group"), F.lit(0.0).alias("value")))

    formats = (cells.where((F.col("keys") == "city") & F.col("a").isNotNull() & F.col("b").isNotNull())
               .withColumn("formats", F.collect_set("b").over(everything))
               .groupBy(*by, F.col("a").alias("city"))
               .agg(F.first("formats").alias("formats"),
                    F.map_from_entries(F.collect_list(F.struct("b", "v"))).alias("values"))
               .select(*by, "city", "values", F.explode("formats").alias("store_format")))

    discounts = (cells.where((F.col("keys") == "discount") & F.col("a").isNotNull())
                 .withColumn("discount", F.col("a").cast("double"))
                 .withColumn("place", F.row_number().over(everything.orderBy("discount"))))
    value = {"value": "value"}
    return [_rows(split.where("place <= 12"), by, "category_gender_split", ["category", "gender", "revenue"], value,
                  "category", "gender"),
            _rows(cohorts, by, "gender_age_revenue", ["gender", "age_group", "revenue"], value, "gender", "age_group"),
            _rows(empty, by, "gender_age_revenue", ["gender", "age_band", "revenue"], value, "gender", "age_group"),
            _rows(formats, by, "city_store_format_matrix", ["city", "store_format", "revenue"],
                  {"value": F.coalesce(F.col("values")[F.col("store_format")], F.lit(0.0))}, "city", "store_format"),
            _rows(discounts, by, "discount_response", ["discount", "revenue"],
                  {"discount": "discount", "aov": F.when(F.col("n") > 0, F.col("v") / F.col("n"))}, "place")]


def _times(cells: DataFrame, by: tuple[str, ...]) -> list[DataFrame]:
    """Revenue by month, by hour, and by weekday and hour."""
    times = cells.where(F.col("keys") == "order_month")
    months = times.groupBy(*by, F.col("a").alias("order_month")).agg(F.sum("v").alias("value"))
    hours = times.where(F.col("c").isNotNull()).groupBy(*by, F.col("c").alias("hour_of_day")).agg(
        F.sum("v").alias("value"), F.array(*[F.sum(F.when(F.col("b") == str(i), F.col("v"))) for i in range(7)])
        .alias("days"))
    # A weekday without any line has NULL cells; other empty cells are 0.
    traded = F.array(*[F.max(F.col("days")[i].isNotNull()).over(Window.partitionBy(*by)) for i in range(7)])
    matrix = (hours.withColumn("traded", traded)
              .select(*by, "hour_of_day", "traded", F.posexplode("days").alias("day_index", "v"))
              .withColumn("value", F.coalesce("v", F.when(F.col("traded")[F.col("day_index")], 0.0))))
    needs, value = ["order_datetime", "revenue"], {"value": "value"}
    return [_rows(months, by, "monthly_revenue_trend", needs, value, "order_month"),
            _rows(hours, by, "hourly_revenue_profile", needs, value, "hour_of_day"),
            _rows(matrix, by, "weekday_hour_matrix", needs, value, "day_index", "hour_of_day")]


def _orders(orders: DataFrame, by: tuple[str, ...], bins: int = 30) -> list[DataFrame]:
    """Customer KPIs, new-customer share and order histograms.

    A customer's first month is found among the months they bought in, so no task holds all orders of one
    customer.
    """
    known = F.col("user_id").isNotNull()
    customers = (orders.groupBy(*by, "user_id").agg(F.sum("n").alias("n")).groupBy(*by)
                 .agg(F.count("user_id").alias("customers"),
                      F.avg(F.when(known, (F.col("n") > 1).cast("int"))).alias("repeating")))

    placed = orders.where(known & F.col("order_id").isNotNull())
    active = placed.groupBy(*by, "user_id", "order_month").agg(F.count("*").alias("n"))
    first = F.min("order_month").over(Window.partitionBy(*by, "user_id"))
    shares = (active.withColumn("new", F.when(F.col("order_month").eqNullSafe(first), F.col("n")).otherwise(0))
              .groupBy(*by, "order_month").agg(F.sum("new").alias("new"), F.sum("n").alias("orders")))

    values = placed.select(*by, F.explode(F.array(*[
        F.struct(F.lit(panel).alias("panel"), F.lit(field).alias("field"), F.col(x).alias("x"))
        for panel, field, x in [("order_revenue_histogram", "revenue", "revenue"),
                                ("order_units_histogram", "quantity", "units")]])).alias("s")).select(*by, "s.*")
    ends = values.groupBy(*by, "panel").agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    ranged = values.join(ends if by else F.broadcast(ends), [*by, "panel"])  # one row per histogram
    place = F.when(F.col("hi") > F.col("lo"), F.least(
        F.floor((F.col("x") - F.col("lo")) * bins / (F.col("hi") - F.col("lo"))), F.lit(bins - 1))).otherwise(0)
    last = F.when(F.col("hi") > F.col("lo"), bins - 1).otherwise(0)
    width = (F.col("hi") - F.col("lo")) / bins
    histogram = (ranged.groupBy(*by, "panel", "field", "lo", "hi", place.cast("int").alias("bin"))
                 .agg(F.count("*").alias("n")).groupBy(*by, "panel", "field", "lo", "hi")
                 .agg(F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias("counts"))
                 .select("*", F.explode(F.sequence(F.lit(0), last)).alias("bin")))
    return [_rows(customers, by, "customer_kpis", ["customer_id"],
                  {"unique_customers": "customers", "repeat_customer_rate": "repeating"}),
            _rows(shares, by, "new_customer_share_by_month", ["order_id", "order_datetime", "customer_id"],
                  {"new_customer_share": F.col("new") / F.col("orders"), "orders": "orders"}, "order_month"),
            _rows(histogram, by, F.col("panel"), ["order_id", F.col("field")],
                  {"lower": F.col("lo") + F.col("bin") * width, "upper": F.col("lo") + (F.col("bin") + 1) * width,
                   "count": F.coalesce(F.col("counts")[F.col("bin")], F.lit(0))}, "bin")]
