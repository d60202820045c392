"""Explanations of sales figures: what changed, who buys less than expected, which days stand out, who returns."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_lens.functions.columns import month_key, nan_to_null, sum0
from retail_lens.session import ensure_checkpoint_dir


def _money(c: Column) -> Column:
    return F.round(F.coalesce(c, F.lit(0.0)), 2).cast("double")


def revenue_drivers(lines: DataFrame, before: int, after: int) -> DataFrame:
    """Per department, its revenue in two years and the five parts that explain the difference.

    ``lines`` have ``department``, ``sku_id``, ``order_datetime``, ``quantity`` above 0 and
    ``line_value_aed``.  For products sold in both years, ``volume`` is the change in units at the old
    average price, ``price`` the change of each product's own price over the new units, and ``mix`` the
    rest; ``new_skus`` and ``dropped_skus`` are products sold in one year only.  Lines are summed per
    product first, so a product on many lines weighs no more than others.
    """
    old, new = F.year("order_datetime") == before, F.year("order_datetime") == after
    products = lines.where(old | new).groupBy("department", "sku_id").agg(
        F.sum(F.when(old, F.col("line_value_aed"))).alias("r0"), F.sum(F.when(old, F.col("quantity"))).alias("u0"),
        F.sum(F.when(new, F.col("line_value_aed"))).alias("r1"), F.sum(F.when(new, F.col("quantity"))).alias("u1"))
    kept = F.col("u0").isNotNull() & F.col("u1").isNotNull()

    def joint(c: str | Column) -> Column:
        return F.sum(F.when(kept, F.col(c) if isinstance(c, str) else c))

    sums = products.groupBy("department").agg(
        F.sum("r0").alias("before"), F.sum("r1").alias("after"),
        F.sum(F.when(F.col("u0").isNull(), F.col("r1"))).alias("new_skus"),
        F.sum(F.when(F.col("u1").isNull(), -F.col("r0"))).alias("dropped_skus"),
        (joint("r1") - joint(F.col("u1") * F.col("r0") / F.col("u0"))).alias("price"),
        ((joint("u1") - joint("u0")) * joint("r0") / joint("u0")).alias("volume"),
        (joint("r1") - joint("r0")).alias("change"))
    return sums.select(
        "department", _money(F.col("before")).alias(f"revenue_{before}"), _money(F.col("after")).alias(f"revenue_{after}"),
        _money(F.col("price")).alias("price"), _money(F.col("volume")).alias("volume"),
        _money(F.col("change") - F.col("price") - F.col("volume")).alias("mix"),
        _money(F.col("new_skus")).alias("new_skus"), _money(F.col("dropped_skus")).alias("dropped_skus"))


def segment_penetration(lines: DataFrame, top: int = 12) -> DataFrame:
    """For the ``top`` categories and every customer segment, revenue against what the segment's spending suggests.

    A segment is a ``gender`` and ``age_group``; lines without one, or without a category, don't count.
    The sums per category and segment are checkpointed, so lines are read once.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    segment = ["gender", "age_group"]
    cells = (lines.dropna(subset=["category", *segment]).groupBy("category", *segment)
             .agg(sum0("line_value_aed").cast("double").alias("revenue")).checkpoint())
    categories = (cells.groupBy("category").agg(F.sum("revenue").alias("category_revenue"))
                  .orderBy(F.desc("category_revenue"), "category").limit(top))
    segments = cells.groupBy(*segment).agg(F.sum("revenue").alias("segment_revenue"))  # genders x age bands: a few dozen
    everything = segments.agg(F.collect_list(F.struct(*segment, "segment_revenue"))).scalar()
    total = cells.agg(F.sum("revenue")).scalar()
    grid = categories.select("category", "category_revenue", F.explode(everything).alias("s")).select(
        "category", "s.gender", "s.age_group", "category_revenue", "s.segment_revenue")
    expected = F.try_divide(F.col("category_revenue") * F.col("segment_revenue"), total)
    return (grid.join(cells, ["category", *segment], "left")
            .select("category", *segment, F.coalesce("revenue", F.lit(0.0)).alias("revenue"), expected.alias("expected_revenue"))
            .withColumn("index_pct", F.try_divide(100 * F.col("revenue"), F.col("expected_revenue"))))


def unusual_days(lines: DataFrame, factor: float = 5.0) -> DataFrame:
    """Dates on which a department's revenue lies far from what is typical of that weekday.

    Typical is the median over the department's dates of one weekday, and far is more than ``factor`` times
    the median distance from it.  Dates without sales count with 0.  Medians are taken in whole cents over
    one row per date, so their groups grow with the calendar and not with the lines.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    cents = F.round(F.round(sum0("line_value_aed"), 2) * 100).cast("bigint")
    daily = (lines.dropna(subset=["department", "order_datetime"])
             .groupBy("department", F.to_date("order_datetime").alias("order_date")).agg(cents.alias("cents")).checkpoint())
    span = daily.agg(F.struct(F.min("order_date").alias("low"), F.max("order_date").alias("high"))).scalar()
    dates = F.explode(F.sequence(span.getField("low"), span.getField("high")))
    full = (daily.select("department").distinct().select("department", dates.alias("order_date"))
            .join(daily, ["department", "order_date"], "left")
            .select("department", "order_date", F.coalesce("cents", F.lit(0)).alias("cents"), F.weekday("order_date").alias("weekday")))
    same_day = Window.partitionBy("department", "weekday")
    apart = F.abs(F.col("cents") - F.col("typical"))
    judged = (full.withColumn("typical", F.median("cents").over(same_day))
              .withColumn("spread", F.median(apart).over(same_day)).where(apart > factor * F.col("spread")))
    return judged.select("department", "order_date", (F.col("cents") / 100).alias("revenue"),
                         (F.col("typical") / 100).alias("typical_revenue"), (F.col("spread") / 100).alias("spread"),
                         F.when(F.col("cents") > F.col("typical"), "high").otherwise("low").alias("direction"))


def second_purchase_curve(lines: DataFrame) -> DataFrame:
    """Per channel of the first order, the share of customers who have bought again by each day.

    Customers who have not returned count as at risk for as long as they could be observed (the
    product-limit estimate).  Only two orders per customer leave each task, however many there are.
    """
    known = lines.dropna(subset=["user_id", "order_datetime"])
    orders = known.groupBy("user_id", "order_id").agg(F.min("order_datetime").alias("at"), F.min("channel").alias("channel"))
    place = F.row_number().over(Window.partitionBy("user_id").orderBy("at", "order_id"))
    early = orders.withColumn("place", place).where(F.col("place") <= 2)
    first, second = (F.col("place") == n for n in (1, 2))
    end = known.agg(F.max("order_datetime")).scalar()
    customers = early.groupBy("user_id").agg(
        F.max(F.when(first, F.col("channel"))).alias("first_channel"), F.max(F.when(first, F.col("at"))).alias("begin"),
        F.max(F.when(second, F.col("at"))).alias("again"))
    days = (customers.groupBy("first_channel", F.date_diff(F.coalesce("again", end), "begin").alias("day"))
            .agg(F.count("*").alias("n"), F.count("again").alias("returned")))
    by_day = Window.partitionBy("first_channel").orderBy("day")
    at_risk = F.sum("n").over(by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    stay = F.product(1 - F.col("returned") / F.col("at_risk")).over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (days.withColumn("at_risk", at_risk).withColumn("returned_share", 1 - stay).where("returned > 0")
            .select("first_channel", "day", "at_risk", "returned", "returned_share"))


#: The dimensions of the sales cube.
CUBE = ["department", "channel", "city", "order_month"]


#: Lines, on average, whose orders or customers a task counts for all subsets of the cube.
LINES_PER_TASK = 200_000


def holders_by_subset(lines: DataFrame, holder: str, count: str) -> DataFrame:
    """Distinct non-NULL values of ``holder`` for every subset of the ``CUBE`` dimensions: ``(grouped_by, *CUBE, count)``.

    All combinations of one holder are brought together before the subsets multiply them, so its groups are told
    apart within a task, and only counts leave it.  Tasks are small enough to do so in memory.
    """
    def group(subset: tuple[str, ...]) -> Column:
        values = [(F.col(c) if c in subset else F.lit(None).cast("string")).alias(c) for c in CUBE]
        return F.struct(F.lit(",".join(subset)).alias("grouped_by"), *values)

    subsets = [subset for n in range(len(CUBE) + 1) for subset in combinations(CUBE, n)]
    held = lines.where(F.col(holder).isNotNull()).select(holder, *CUBE).distinct()
    together = held.repartition(-(-lines.count() // LINES_PER_TASK) or 1, holder)
    groups = together.select(holder, F.inline(F.array(*[group(subset) for subset in subsets]))).distinct()
    return groups.groupBy("grouped_by", *CUBE).agg(F.count("*").alias(count))


def sales_cube(lines: DataFrame) -> DataFrame:
    """Lines, revenue, units, orders and customers for every subset of the ``CUBE`` dimensions.

    ``grouped_by`` names the subset; other dimensions are NULL.  Lines are summed per combination before the
    subsets multiply them; orders and customers are counted apart (see ``holders_by_subset``).
    """
    dated = lines.withColumn("order_month", month_key("order_datetime"))
    sums = dated.groupBy(*CUBE).agg(
        F.count("*").alias("lines"), F.sum("line_value_aed").alias("revenue"), F.sum("quantity").alias("units"))
    names = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in CUBE])
    totals = sums.cube(*CUBE).agg(names.alias("grouped_by"), *[F.sum(c).alias(c) for c in ("lines", "revenue", "units")])
    parts = (totals.unionByName(holders_by_subset(dated, "order_id", "orders"), allowMissingColumns=True)
             .unionByName(holders_by_subset(dated, "user_id", "customers"), allowMissingColumns=True))
    return parts.groupBy("grouped_by", *CUBE).agg(
        F.sum("lines").alias("lines"), sum0("revenue").cast("double").alias("revenue"), sum0("units").cast("bigint").alias("units"),
        sum0("orders").cast("bigint").alias("orders"), sum0("customers").cast("bigint").alias("customers"))


#: Type of the two amounts of a line that a correction can change.
AMOUNTS = "struct<line_value_aed: double, return_value_aed: double>"


def close_after(at: str | Column) -> Column:
    """The first midnight after ``at`` that starts a month."""
    return F.add_months(F.trunc(at, "month"), 1)


def revenue_by_close(lines: DataFrame, corrections: DataFrame) -> DataFrame:
    """Net revenue of every purchase month as it stood at each later month-end close.

    A close sees what was recorded before it.  A line's contribution changes only at closes after a new
    delivery or correction of it, so just these changes are summed and then added up over the closes;
    no line is looked at once per close.
    """
    value, key = F.struct("line_value_aed", "return_value_aed"), ["order_id", "line_no"]
    delivered = lines.select(*key, close_after("ingested_at").alias("close_date"), F.col("ingested_at").alias("at"), F.struct(
        month_key("order_datetime").alias("month"), value.alias("v")).alias("line")).groupBy(*key, "close_date").agg(
        F.max_by("line", "at").alias("line"), F.lit(None).cast(AMOUNTS).alias("fix"))
    corrected = corrections.select(*key, close_after("corrected_at").alias("close_date"), F.struct("corrected_at", "correction_id").alias("at"),
                                   value.alias("fix")).groupBy(*key, "close_date").agg(
        F.lit(None).cast(delivered.schema["line"].dataType).alias("line"), F.max_by("fix", "at").alias("fix"))
    history = Window.partitionBy(*key).orderBy("close_date")
    events = delivered.unionByName(corrected).groupBy(*key, "close_date").agg(F.max("line").alias("line"), F.max("fix").alias("fix"))
    states = events.select(*key, "close_date", F.last("line", True).over(history).alias("line"), F.last("fix", True).over(history).alias("fix"))

    def amount(field: str) -> Column:
        current = F.coalesce(F.col(f"fix.{field}"), F.col(f"line.v.{field}"))
        return F.coalesce(nan_to_null(current), F.lit(0.0)).cast("decimal(20,4)")

    now = F.struct(F.col("line.month").alias("month"), F.lit(1).alias("lines"), (amount("line_value_aed") - amount("return_value_aed")).alias("net"))
    changes = states.select(*key, "close_date", now.alias("now")).withColumn("old", F.lag("now").over(history))
    undone = F.struct(F.col("old.month").alias("month"), F.lit(-1).alias("lines"), (-F.col("old.net")).alias("net"))
    moved = (changes.select("close_date", F.explode(F.array(F.col("now"), undone)).alias("m")).where("m.month is not null")
             .groupBy("close_date", "m.month").agg(F.sum("m.lines").alias("lines"), F.sum("m.net").alias("net")))

    ensure_checkpoint_dir(lines.sparkSession)
    moved = moved.checkpoint()  # one row per month and close
    ends = (lines.agg(F.min("ingested_at").alias("a"), F.max("ingested_at").alias("b"))
            .join(corrections.agg(F.max("corrected_at").alias("c")))
            .select(F.struct(close_after("a").alias("low"), close_after(F.greatest("b", "c")).alias("high"))).scalar())
    closes = F.explode(F.sequence(ends.getField("low"), ends.getField("high"), F.expr("interval 1 month")))
    by_close = Window.partitionBy("month").orderBy("close_date")
    stood = (moved.select("month").distinct().select("month", closes.alias("close_date"))
             .join(moved, ["month", "close_date"], "left")
             .select("month", "close_date", F.sum("lines").over(by_close).alias("lines"), F.sum("net").over(by_close).alias("net"))
             .where((F.col("lines") > 0) & (F.col("month") < F.date_format("close_date", "yyyy-MM")))
             .withColumn("revenue", F.round("net", 2)))
    return stood.select("close_date", "month", "lines", F.col("revenue").cast("double").alias("revenue"),
                        (F.col("revenue") - F.lag("revenue").over(by_close)).cast("double").alias("change"))
