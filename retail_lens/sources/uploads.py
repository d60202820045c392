"""Raw CSV sales extracts: resolve header roles per upload and load typed lines.

An upload is a set of rows ``(upload_id, line_no, raw_line)``; line 1 is the
header.  Headers differ between uploads, so the meaning of every column is
worked out per upload from its header text: headers are trimmed, compared
ignoring case, and may put one space, underscore or hyphen between words.
When several columns match a role the leftmost wins.

Everything runs as Spark expressions over the raw lines: fields are split
with a CSV-aware pattern, each upload's role positions are joined to its
data lines, and values are parsed with ``try_`` casts so a bad value becomes
NULL and marks its line invalid instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_lens.functions.text import csv_fields, null_if_missing, number, whole_number
from retail_lens.functions.timestamps import parse_timestamp
from retail_lens.sources.roles import ROLE_SPELLINGS

#: Roles matched by exact header text only.
EXACT_ROLES = [("order_id", "order_id")]


def spelling_pattern(spellings: list[str]) -> str:
    """Whole-header regex for a role: words joined by an optional space, underscore or hyphen."""
    alternatives = ["[ _-]?".join(word for word in s.split(" ")) for s in spellings]
    return "^(" + "|".join(alternatives) + ")$"


def header_cells(uploads: DataFrame) -> DataFrame:
    """``(upload_id, position, header)`` of every header cell, trimmed, 1-based."""
    heads = uploads.where(F.col("line_no") == 1)
    return (heads.select("upload_id", F.posexplode(csv_fields("raw_line")).alias("i", "cell"))
            .select("upload_id", (F.col("i") + 1).cast("int").alias("position"),
                    F.trim(F.col("cell")).alias("header")))


def resolve_roles(uploads: DataFrame) -> DataFrame:
    """``(upload_id, role, header, position)`` for every role an upload's header supplies."""
    cells = header_cells(uploads)
    norm = F.lower(F.col("header"))
    matches = F.array(*[
        F.when(norm.rlike(spelling_pattern(spellings)),
               F.struct(F.lit(role).alias("role"), F.lit(tier).alias("tier")))
        for role, tier, spellings in ROLE_SPELLINGS
    ], *[
        F.when(F.col("header") == F.lit(text), F.struct(F.lit(role).alias("role"), F.lit(0).alias("tier")))
        for role, text in EXACT_ROLES
    ])
    hits = cells.select("upload_id", "position", "header",
                        F.explode(F.filter(matches, lambda m: m.isNotNull())).alias("m"))
    best = F.min_by(F.struct("header", "position"), F.struct(F.col("m.tier"), F.col("position")))
    return (hits.groupBy("upload_id", F.col("m.role").alias("role")).agg(best.alias("b"))
            .select("upload_id", "role", "b.header", "b.position"))


#: Roles whose values stay text.
TEXT_ROLES = ["order_id", "customer_id", "gender", "age_group", "city", "store_format", "department", "category",
              "brand", "sku_id", "channel", "payment", "nationality_group"]
#: Roles whose values are parsed; a line is invalid if one of them fails to parse.
CHECKED_ROLES = ["order_datetime", "quantity", "unit_price", "discount", "line_value"]


def load_lines(uploads: DataFrame) -> DataFrame:
    """The main fields of ``typed_lines``."""
    return typed_lines(uploads, resolve_roles(uploads)).select(
        "upload_id", "line_no", "order_id", "order_datetime", "customer_id", "city", "department", "quantity",
        "unit_price", "discount", "revenue", "valid")


def typed_lines(uploads: DataFrame, roles: DataFrame) -> DataFrame:
    """Typed sales lines from raw extracts, one row per non-blank data line, with all roles.

    ``revenue`` is the line-value field when the upload has one, else
    ``quantity * unit_price - discount`` (the discount only when the upload
    has that role); any NULL operand gives NULL.  ``valid`` is false when a
    present value failed to parse; an ``age`` that does is NULL.  ``roles`` lists the upload's roles.
    """
    positions = roles.groupBy("upload_id").agg(F.map_from_entries(F.collect_list(
        F.struct("role", "position"))).alias("pos"))
    data = uploads.where((F.col("line_no") > 1) & (F.trim(F.col("raw_line")) != ""))
    joined = data.join(positions, "upload_id", "left").withColumn("fields", csv_fields("raw_line"))

    def field(role: str) -> Column:
        p = F.col("pos").getItem(role)
        return F.when(p.isNotNull(), null_if_missing(F.element_at(F.col("fields"), p)))

    raw = {role: field(role) for role in [*TEXT_ROLES, *CHECKED_ROLES, "age"]}
    quantity = whole_number(raw["quantity"], "int")
    unit_price = number(raw["unit_price"])
    discount = number(raw["discount"])
    line_value = number(raw["line_value"])
    order_datetime = parse_timestamp(raw["order_datetime"])
    has_value = F.col("pos").getItem("line_value").isNotNull()
    has_discount = F.col("pos").getItem("discount").isNotNull()
    derived = F.when(F.col("has_discount"), F.col("quantity") * F.col("unit_price") - F.col("discount")).otherwise(
        F.col("quantity") * F.col("unit_price"))
    typed = joined.select(
        "upload_id", "line_no",
        *[raw[role].alias(role) for role in TEXT_ROLES],
        F.map_keys("pos").alias("roles"), number(raw["age"]).alias("age"),
        order_datetime.alias("order_datetime"), quantity.alias("quantity"), unit_price.alias("unit_price"),
        discount.alias("discount"),
        line_value.alias("line_value"),
        has_value.alias("has_value"), has_discount.alias("has_discount"),
        ((raw["order_datetime"].isNull() | order_datetime.isNotNull())
         & (raw["quantity"].isNull() | quantity.isNotNull())
         & (raw["unit_price"].isNull() | unit_price.isNotNull())
         & (raw["discount"].isNull() | discount.isNotNull())
         & (raw["line_value"].isNull() | line_value.isNotNull())).alias("valid"))
    return typed.select(
        "upload_id", "line_no", *TEXT_ROLES, "roles", "age", "order_datetime", "quantity", "unit_price", "discount",
        F.when(F.col("has_value"), F.col("line_value")).otherwise(derived).cast("double").alias("revenue"),
        F.coalesce("valid", F.lit(True)).alias("valid"))
