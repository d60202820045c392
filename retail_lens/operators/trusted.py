"""Sales lines that reports can trust: one spelling per value, gaps filled from the master tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_lens.functions.columns import col, nan_to_null
from retail_lens.operators.keys import key_hash, repeated_keys, split_by_keys
from retail_lens.operators.lines import LINE_KEY, apply_corrections, choose_delivery, corrected_keys, dedupe_lines
from retail_lens.operators.profiles import as_of_profiles

PRODUCT_FIELDS = ["department", "category", "brand"]
CUSTOMER_FIELDS = ["gender", "nationality_group"]


def common_spellings(lines: DataFrame, column: str) -> DataFrame:
    """``(folded, spelling)``: of trimmed values that differ only in case, the one on most lines (ties: smaller)."""
    counts = lines.where(F.col(column).isNotNull()).groupBy(F.trim(column).alias("spelling")).agg(
        F.count("*").alias("n"))
    return counts.groupBy(F.lower("spelling").alias("folded")).agg(
        F.min_by("spelling", F.struct(-F.col("n"), F.col("spelling"))).alias("spelling"))


def gender_label(gender: str | Column) -> Column:
    """Male, Female or Unspecified for any spelling; NULL stays NULL."""
    text = F.lower(F.trim(col(gender)))
    return (F.when(text.isin("m", "male"), "Male").when(text.isin("f", "female"), "Female")
            .when(text.isNotNull(), "Unspecified"))


def customer_gaps(lines: DataFrame, profiles: DataFrame) -> DataFrame:
    """Profile values, valid at purchase, of the lines that lack a customer field: one row per such line."""
    narrow = dedupe_lines(lines.select(*LINE_KEY, "ingested_at", "user_id", "order_datetime", *CUSTOMER_FIELDS),
                          with_copies=False)
    lacking = narrow.where(F.col("user_id").isNotNull() & F.col("order_datetime").isNotNull()
                           & (F.col("gender").isNull() | F.col("nationality_group").isNull()))
    found = as_of_profiles(lacking.select(*LINE_KEY, "user_id", "order_datetime"), profiles)
    return found.select(*LINE_KEY, *[f"profile_{c}" for c in CUSTOMER_FIELDS])


def trusted_lines(lines: DataFrame, corrections: DataFrame, catalog: DataFrame, profiles: DataFrame,
                  cities: DataFrame) -> DataFrame:
    """One corrected row per order line, with all source columns.

    Product fields come from the catalog and fall back to the line's own trimmed text; cities take
    the spelling given in ``cities`` (see ``common_spellings``); missing customer fields come from the
    profile valid at purchase; NaN becomes NULL.  Only lines with several deliveries, corrections or
    customer gaps are shuffled, once and by line key; all others are written as they are read.
    """
    gaps = customer_gaps(lines, profiles).checkpoint()
    touched = (repeated_keys(lines, LINE_KEY).unionByName(corrected_keys(corrections, lines))
               .unionByName(gaps.select(key_hash(LINE_KEY).alias("hash"))))
    several, plain = split_by_keys(lines, LINE_KEY, touched)
    mended = apply_corrections(choose_delivery(several), corrections).drop("last_correction_id").join(gaps, LINE_KEY, "left")
    products = catalog.select("sku_id", *[F.col(c).alias(f"catalog_{c}") for c in PRODUCT_FIELDS])
    joined = (mended.unionByName(plain, allowMissingColumns=True)
              .join(products, "sku_id", "left")
              .join(cities, F.lower(F.trim("city")) == F.col("folded"), "left"))
    values = {name: nan_to_null(name) for name, dtype in lines.dtypes if dtype == "double"}
    values |= {c: F.coalesce(f"catalog_{c}", F.trim(c)) for c in PRODUCT_FIELDS}
    values |= {c: F.coalesce(c, f"profile_{c}") for c in CUSTOMER_FIELDS}
    values |= {"city": F.col("spelling"), "gender": gender_label(values["gender"])}
    return joined.select(*[values.get(c, F.col(c)).alias(c) for c in lines.columns])
