"""Facet values and facet filters.

A selection is ``{facet: [values]}``: AND across facets, any-of within one.
An empty list, a list containing ``"All"`` or a facet the table lacks is a
no-op, and no predicate is added for it, so Catalyst sees only the active
facets and pushes them into the parquet scan.  Values are compared with the
column's text exactly (case and spaces matter); NULL fails an active facet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from retail_lens.functions.columns import age_band

#: The dashboard's facets, in sidebar order.
FACETS = ["city", "department", "category", "brand", "channel", "gender", "age_group",
          "store_format", "nationality_group"]

ALL = "All"


def _as_text(df: DataFrame, column: str):
    # String columns are compared as they are so the predicate reaches the scan.
    if isinstance(df.schema[column].dataType, StringType):
        return F.col(column)
    return F.col(column).cast("string")


def active_facets(df: DataFrame, selection: dict[str, list[str]]) -> dict[str, list[str]]:
    """The facets of ``selection`` that actually restrict rows."""
    return {facet: list(values) for facet, values in selection.items()
            if values and ALL not in values and facet in df.columns}


def facet_predicate(df: DataFrame, selection: dict[str, list[str]]):
    """One Column predicate for the active facets, or None when none is active."""
    predicate = None
    for facet, values in active_facets(df, selection).items():
        cond = _as_text(df, facet).isin(values)
        predicate = cond if predicate is None else predicate & cond
    return predicate


def apply_filters(df: DataFrame, selection: dict[str, list[str]]) -> DataFrame:
    """Lines matching the selection; adding a facet never adds rows."""
    predicate = facet_predicate(df, selection)
    return df if predicate is None else df.where(predicate)


def with_age_group(df: DataFrame, age: str = "age") -> DataFrame:
    """Add the derived ``age_group`` facet when the table has ages but no band."""
    if "age_group" in df.columns or age not in df.columns:
        return df
    return df.withColumn("age_group", age_band(age))


def facet_values(df: DataFrame, facets: list[str] = FACETS) -> DataFrame:
    """Distinct non-NULL values of every facet present, from one scan: ``(facet, value)``."""
    present = [f for f in facets if f in df.columns]
    if not present:
        return df.sparkSession.createDataFrame([], "facet string, value string")
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("facet"), _as_text(df, f).alias("value")) for f in present])).alias("f"))
    return (stacked.select("f.facet", "f.value").where(F.col("value").isNotNull()).distinct())
