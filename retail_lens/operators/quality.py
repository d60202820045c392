"""Data-quality checks of sales lines: rule validation, column profiles,
catalog conformance, spelling variants and load lateness.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from retail_lens.functions.columns import nan_to_null


def rule_checks(df: DataFrame) -> dict[str, F.Column]:
    """The data dictionary's rules as named failure conditions (NaN counts as NULL)."""
    qty = F.col("quantity")
    value = nan_to_null("line_value_aed")
    price = nan_to_null("unit_price_after_discount_aed")
    discount = nan_to_null("discount_aed")
    refund = nan_to_null("return_value_aed")
    return {
        "no_datetime": F.col("order_datetime").isNull(),
        "bad_quantity": qty.isNull() | (qty <= 0),
        "no_value": value.isNull() | (value < 0),
        "no_sku": F.col("sku_id").isNull(),
        "value_mismatch": (qty.isNotNull() & price.isNotNull() & value.isNotNull()
                           & (F.abs(value - price * qty) > 0.01)),
        "promo_mismatch": (((F.col("promo_used") == 1) & (discount.isNull() | (discount == 0)))
                           | ((F.col("promo_used") == 0) & (discount > 0))),
        "bad_age": F.col("age").isNotNull() & ((F.col("age") < 0) | (F.col("age") > 120)),
        "refund_mismatch": (F.col("returned") == 0) & (refund > 0),
    }


def failed_rules(df: DataFrame) -> F.Column:
    """Array of the names of the rules a line fails (empty when it passes)."""
    checks = rule_checks(df)
    return F.filter(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name))
                              for name, cond in checks.items()]), lambda x: x.isNotNull())


#: Columns whose distinct values a task gathers together.
COLUMNS_AT_A_TIME = 5


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, NaNs (double columns) and exact distinct non-NULL values.

    Rows, NULLs and NaNs are counted in one aggregate without keys.  For the distinct values, each row is
    unpivoted into its non-NULL values; repeated values of a column collapse before the shuffle.  A task does so for a few
    columns at a time, since it has to remember the values it has seen.  -0.0 and 0.0 count as one value.
    """
    fields = df.schema.fields

    def is_nan(f):
        real = isinstance(f.dataType, (DoubleType, FloatType))
        return F.isnan(F.col(f"`{f.name}`")) if real else F.lit(False)

    def text(f):
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (DoubleType, FloatType)):
            c = F.when(c == 0, F.lit(0.0)).when(~F.isnan(c), c)
        return c.cast("string")

    counts = df.agg(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.count("*").alias("rows"),
                 F.count_if(F.col(f"`{f.name}`").isNull()).alias("nulls"), F.count_if(is_nan(f)).alias("nans"))
        for f in fields]).alias("c")).select(F.inline("c"))

    def distinct_values(first: int) -> DataFrame:
        values = df.select(F.posexplode(F.array(*[text(f) for f in fields[first:first + COLUMNS_AT_A_TIME]])).alias("i", "v"))
        return (values.where("v IS NOT NULL").distinct().groupBy((F.col("i") + first).alias("i"))
                .agg(F.count("*").alias("distinct_values")))

    distinct = reduce(DataFrame.unionByName, [distinct_values(i) for i in range(0, len(fields), COLUMNS_AT_A_TIME)])
    names = F.array(*[F.lit(f.name) for f in fields])
    named = distinct.select(names[F.col("i")].alias("column_name"), "distinct_values")
    return (counts.join(F.broadcast(named), "column_name", "left")  # one row per column
            .select("column_name", "rows", "nulls", "nans",
                    F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values")))


def _norm_text(c):
    return F.lower(F.trim(c))


CATALOG_ISSUES = ["null_sku", "unknown_sku", "department_mismatch", "category_mismatch",
                  "brand_mismatch", "brand_case_only"]


def catalog_conformance(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Lines per catalog issue; all issues listed, 0 when none.

    ``catalog`` is the product master, one row per SKU; Spark broadcasts it
    when its measured size allows.
    """
    cat = catalog.select(F.col("sku_id").alias("c_sku"), F.col("department").alias("c_department"),
                         F.col("category").alias("c_category"), F.col("brand").alias("c_brand"))
    joined = lines.select("sku_id", "department", "category", "brand").join(
        cat, F.col("sku_id") == F.col("c_sku"), "left")
    matched = F.col("c_sku").isNotNull()

    def differs(a, b):
        return ~_norm_text(F.col(a)).eqNullSafe(_norm_text(F.col(b)))

    flags = {
        "null_sku": F.col("sku_id").isNull(),
        "unknown_sku": F.col("sku_id").isNotNull() & ~matched,
        "department_mismatch": matched & differs("department", "c_department"),
        "category_mismatch": matched & differs("category", "c_category"),
        "brand_mismatch": matched & differs("brand", "c_brand"),
        "brand_case_only": matched & ~differs("brand", "c_brand") & ~F.col("brand").eqNullSafe(F.col("c_brand")),
    }
    row = joined.agg(*[F.count(F.when(cond, F.lit(1))).alias(name) for name, cond in flags.items()])
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("issue"), F.col(name).cast("bigint").alias("lines")) for name in CATALOG_ISSUES
    ])).alias("i")).select("i.*")


def spelling_variants(df: DataFrame, columns: list[str]) -> DataFrame:
    """Values stored under several spellings that differ only in case or surrounding spaces.

    Rows ``(column_name, normal, variants, lines, top_spelling)`` for each
    normal form with at least two stored spellings.
    """
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("spelling")) for c in columns
    ])).alias("s")).select("s.*").where(F.col("spelling").isNotNull())
    spellings = stacked.groupBy("column_name", "spelling").agg(F.count("*").alias("n"))
    by_normal = spellings.groupBy("column_name", _norm_text(F.col("spelling")).alias("normal")).agg(
        F.count("*").cast("bigint").alias("variants"),
        F.sum("n").cast("bigint").alias("lines"),
        F.min_by("spelling", F.struct(-F.col("n"), F.col("spelling"))).alias("top_spelling"))
    return by_normal.where(F.col("variants") >= 2)


def late_lines(df: DataFrame) -> DataFrame:
    """Per load day: lines, lines loaded over 24 hours after purchase, early lines, worst delay."""
    delay_hours = F.timestamp_diff("MICROSECOND", F.col("order_datetime"), F.col("ingested_at")) / 3.6e9
    late = F.col("ingested_at") > F.col("order_datetime") + F.expr("INTERVAL 24 HOURS")
    early = F.col("ingested_at") < F.col("order_datetime")
    return (df.groupBy(F.to_date("ingested_at").alias("load_date"))
            .agg(F.count("*").cast("bigint").alias("lines"),
                 F.count(F.when(late, F.lit(1))).cast("bigint").alias("late_lines"),
                 F.count(F.when(early, F.lit(1))).cast("bigint").alias("early_lines"),
                 F.max(delay_hours).cast("double").alias("max_delay_hours")))
