"""Line-level jobs: prepared lines, facet filters, CSV export, de-duplication,
corrections and data-quality checks.

Jobs whose result is a table write it below ``spark.checkpoint.dir`` (a fresh
folder per run) and return it read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_lens.functions.columns import age_band, month_key, nan_to_null
from retail_lens.operators import lines as line_ops
from retail_lens.operators.features import calendar_features
from retail_lens.operators import quality
from retail_lens.operators.filters import apply_filters as filter_lines
from retail_lens.operators.filters import facet_values as facet_value_rows
from retail_lens.operators.filters import with_age_group
from retail_lens.operators.keys import split_by_keys
from retail_lens.plans.sql_parts import AGE_BAND, MONTH, is_nan, nan_to_null as sql_nan_to_null
from retail_lens.session import ensure_checkpoint_dir, output_folder
from retail_lens.sources import csv_export, storage, tables

KEY_COLUMNS = ["order_id", "line_no", "ingested_at"]


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.order_lines(spark, tables_dir)


def prepared_lines(df: DataFrame) -> DataFrame:
    """Lines with calendar fields derived from ``order_datetime`` and the age band."""
    return calendar_features(df).withColumn("age_group", age_band("age"))


def prepare_lines(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Derive calendar fields and age bands for every line and write the prepared table.

    The table goes to ``output_dir``, or to a fresh folder below ``spark.checkpoint.dir``.
    """
    prepared = prepared_lines(_lines(spark, tables_dir))
    table = storage.write_table(prepared, output_folder(spark, "prepared_lines", output_dir))
    return table.select(*KEY_COLUMNS, "order_date", "order_month", "day_of_week", "hour_of_day", "age_group")


PREPARE_LINES_SQL = f"""
SELECT order_id, line_no, ingested_at, CAST(order_datetime AS DATE) AS order_date, {MONTH} AS order_month,
       dayname(order_datetime) AS day_of_week, CAST(hour(order_datetime) AS INTEGER) AS hour_of_day,
       {AGE_BAND} AS age_group
FROM order_lines"""


# --- Facets -----------------------------------------------------------------

#: The facet selection of the ``apply_filters`` job.
EXAMPLE_SELECTION = {
    "city": ["Marsa Nahr", "Khor Amwaj"],
    "department": ["All"],
    "category": ["All"],
    "brand": ["All"],
    "channel": ["In-Store POS"],
    "gender": ["Female", "F"],
    "age_group": ["All"],
    "store_format": ["All"],
    "nationality_group": ["All"],
}


def apply_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines matching one facet selection (AND across facets, any-of within one)."""
    lines = with_age_group(_lines(spark, tables_dir))
    return filter_lines(lines, EXAMPLE_SELECTION).select(*KEY_COLUMNS, "city", "channel", "gender")


APPLY_FILTERS_SQL = """
SELECT order_id, line_no, ingested_at, city, channel, gender FROM order_lines
WHERE city IN ('Marsa Nahr', 'Khor Amwaj') AND channel IN ('In-Store POS') AND gender IN ('Female', 'F')"""


def facet_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selectable values of every dashboard facet, from the unfiltered lines."""
    return facet_value_rows(with_age_group(_lines(spark, tables_dir)))


FACET_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT DISTINCT '{f}' AS facet, CAST({expr} AS VARCHAR) AS value FROM order_lines WHERE {expr} IS NOT NULL"
    for f, expr in [("city", "city"), ("department", "department"), ("category", "category"),
                    ("brand", "brand"), ("channel", "channel"), ("gender", "gender"),
                    ("age_group", f"({AGE_BAND})"), ("store_format", "store_format"),
                    ("nationality_group", "nationality_group")])


EXPORT_SELECTION = {"city": ["Marsa Nahr", "Wadi Sahil"], "department": ["Grocery"]}


def export_filtered_lines(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Export one facet selection as headed UTF-8 CSV and return the file read back."""
    lines = _lines(spark, tables_dir)
    selected = calendar_features(filter_lines(lines, EXPORT_SELECTION))
    folder = output_folder(spark, "export", output_dir)
    csv_export.export_csv(selected, folder)
    back = csv_export.read_exported(spark, folder, selected.schema)
    return back.select(*KEY_COLUMNS, "city", "department", "brand", "line_value_aed")


EXPORT_FILTERED_LINES_SQL = """
SELECT order_id, line_no, ingested_at, city, department, brand, line_value_aed FROM order_lines
WHERE city IN ('Marsa Nahr', 'Wadi Sahil') AND department = 'Grocery'"""


# --- De-duplication and corrections ----------------------------------------

def dedupe_order_lines(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """One row per order line, the latest delivery, with the number of copies; written as a table."""
    deduped = line_ops.dedupe_lines(_lines(spark, tables_dir))
    table = storage.write_table(deduped, output_folder(spark, "deduped_lines", output_dir))
    return table.select(*KEY_COLUMNS, "sku_id", "quantity", "line_value_aed", "copies")


DEDUPE_ORDER_LINES_SQL = """
SELECT order_id, line_no, ingested_at, sku_id, quantity, line_value_aed, CAST(copies AS BIGINT) AS copies FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id, line_no ORDER BY ingested_at DESC) AS rn,
         count(*) OVER (PARTITION BY order_id, line_no) AS copies
  FROM order_lines) WHERE rn = 1"""


def merge_corrections(spark: SparkSession, table_root: str, corrections: DataFrame) -> DataFrame:
    """Upsert the lines changed by ``corrections`` into the lines table at ``table_root``.

    Only corrected lines are rewritten into the new version; applying the
    same corrections again yields the same values (a correction's non-NULL
    fields overwrite, its NULL fields keep the line's value).  Lines that no
    correction names are neither joined nor shuffled.
    """
    ensure_checkpoint_dir(spark)
    current = storage.read_current(spark, table_root).drop("last_correction_id")
    named, _ = split_by_keys(current, line_ops.LINE_KEY, line_ops.corrected_keys(corrections, current))
    corrected = line_ops.apply_corrections(named, corrections)
    changed = corrected.where(F.col("last_correction_id").isNotNull()).checkpoint()  # the upsert reads it more than once
    return storage.upsert(spark, table_root, changed, line_ops.LINE_KEY)


def merge_line_corrections(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Upsert return, void and reprice corrections into the de-duplicated lines.

    The de-duplicated lines are the table's first version; the corrected
    lines are upserted by ``(order_id, line_no)`` as the next version, and
    corrections that match no line go to a side table.  Run again into the
    same folder, it corrects the table that is there, so readers never see
    corrections vanish.
    """
    corrections = tables.line_corrections(spark, tables_dir)
    run = output_folder(spark, "corrected_lines", output_dir)
    table_root = f"{run}/lines"
    if storage.read_current(spark, table_root) is None:
        base = line_ops.dedupe_lines(_lines(spark, tables_dir), with_copies=False)
        storage.upsert(spark, table_root, base.withColumn("last_correction_id", F.lit(None).cast("bigint")),
                       line_ops.LINE_KEY)
    merged = merge_corrections(spark, table_root, corrections)
    storage.write_table(line_ops.unmatched_corrections(merged, corrections), f"{run}/unmatched_corrections")
    return merged.select("order_id", "line_no", "returned", "return_reason", "return_value_aed",
                         "line_value_aed", "last_correction_id")


_WINNERS_SQL = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id, line_no
                                            ORDER BY corrected_at DESC, correction_id DESC) AS crn
               FROM line_corrections) WHERE crn = 1"""

_BASE_SQL = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id, line_no ORDER BY ingested_at DESC) AS rn
               FROM order_lines) WHERE rn = 1"""

MERGE_LINE_CORRECTIONS_SQL = f"""
WITH b AS ({_BASE_SQL}), w AS ({_WINNERS_SQL})
SELECT b.order_id, b.line_no, coalesce(w.returned, b.returned) AS returned,
       coalesce(w.return_reason, b.return_reason) AS return_reason,
       coalesce(w.return_value_aed, b.return_value_aed) AS return_value_aed,
       coalesce(w.line_value_aed, b.line_value_aed) AS line_value_aed,
       CAST(w.correction_id AS BIGINT) AS last_correction_id
FROM b LEFT JOIN w ON w.order_id = b.order_id AND w.line_no = b.line_no"""


def net_revenue_by_month_after_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue of de-duplicated lines before and after corrections."""
    needed = [*KEY_COLUMNS, "order_datetime", *line_ops.CORRECTED_FIELDS]
    base = line_ops.dedupe_lines(_lines(spark, tables_dir).select(*needed), with_copies=False)
    # The value before corrections rides along, so one join with the winners suffices.
    with_gross = base.withColumn("gross_value", F.col("line_value_aed"))
    both = line_ops.apply_corrections(with_gross, tables.line_corrections(spark, tables_dir))
    return (both.groupBy(month_key("order_datetime").alias("month"))
            .agg(F.coalesce(F.sum(nan_to_null("gross_value")), F.lit(0.0)).alias("gross"),
                 (F.coalesce(F.sum(nan_to_null("line_value_aed")), F.lit(0.0))
                  - F.coalesce(F.sum(nan_to_null("return_value_aed")), F.lit(0.0))).alias("net"),
                 F.count("last_correction_id").cast("bigint").alias("corrected_lines"))
            .select("month", F.col("gross").cast("double"), F.col("net").cast("double"), "corrected_lines"))


NET_REVENUE_BY_MONTH_AFTER_CORRECTIONS_SQL = f"""
WITH b AS ({_BASE_SQL}), w AS ({_WINNERS_SQL}),
m AS (SELECT {MONTH.replace("order_datetime", "b.order_datetime")} AS month,
             {sql_nan_to_null("b.line_value_aed")} AS gross_v,
             {sql_nan_to_null("coalesce(w.line_value_aed, b.line_value_aed)")} AS net_v,
             {sql_nan_to_null("coalesce(w.return_value_aed, b.return_value_aed)")} AS ret_v,
             w.correction_id
      FROM b LEFT JOIN w ON w.order_id = b.order_id AND w.line_no = b.line_no)
SELECT month, CAST(coalesce(sum(gross_v), 0) AS DOUBLE) AS gross,
       CAST(coalesce(sum(net_v), 0) - coalesce(sum(ret_v), 0) AS DOUBLE) AS net,
       CAST(count(correction_id) AS BIGINT) AS corrected_lines
FROM m GROUP BY 1"""


# --- Data quality -----------------------------------------------------------

def validate_order_lines(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Check every line against the dictionary's rules; one row per line and failed rule.

    Failing lines with their rule names go to the quarantine folder, passing
    lines to the clean lines folder.  Each folder is written on its own: one
    write into both would sort all lines by status first.
    """
    lines = _lines(spark, tables_dir)
    checked = lines.withColumn("failed_rules", quality.failed_rules(lines))
    folder = output_folder(spark, "validated_lines", output_dir)
    storage.write_table(checked.where(F.size("failed_rules") == 0), f"{folder}/status=clean")
    quarantine = storage.write_table(checked.where(F.size("failed_rules") > 0), f"{folder}/status=quarantine")
    return quarantine.select(*KEY_COLUMNS, F.explode("failed_rules").alias("rule"))


def _rules_sql() -> str:
    rev = sql_nan_to_null("line_value_aed")
    price = sql_nan_to_null("unit_price_after_discount_aed")
    disc = sql_nan_to_null("discount_aed")
    refund = sql_nan_to_null("return_value_aed")
    rules = {
        "no_datetime": "order_datetime IS NULL",
        "bad_quantity": "quantity IS NULL OR quantity <= 0",
        "no_value": f"{rev} IS NULL OR {rev} < 0",
        "no_sku": "sku_id IS NULL",
        "value_mismatch": f"quantity IS NOT NULL AND {price} IS NOT NULL AND {rev} IS NOT NULL "
                          f"AND abs({rev} - {price} * quantity) > 0.01",
        "promo_mismatch": f"(promo_used = 1 AND ({disc} IS NULL OR {disc} = 0)) OR (promo_used = 0 AND {disc} > 0)",
        "bad_age": "age IS NOT NULL AND (age < 0 OR age > 120)",
        "refund_mismatch": f"returned = 0 AND {refund} > 0",
    }
    return "\nUNION ALL\n".join(
        f"SELECT order_id, line_no, ingested_at, '{name}' AS rule FROM order_lines WHERE coalesce({cond}, false)"
        for name, cond in rules.items())


VALIDATE_ORDER_LINES_SQL = _rules_sql()


def data_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column: rows, NULLs, NaNs and exact distinct non-NULL values."""
    return quality.column_profile(_lines(spark, tables_dir))


def _profile_sql() -> str:
    parts = []
    for name, dtype in tables.ORDER_LINES_SCHEMA:
        if dtype == "double":
            nans = f"count(*) FILTER (WHERE {is_nan(name)})"
            distinct = f"count(DISTINCT {name}) FILTER (WHERE NOT {is_nan(name)})"
        else:
            nans = "0"
            distinct = f"count(DISTINCT {name})"
        parts.append(f"SELECT '{name}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
                     f"CAST(count(*) FILTER (WHERE {name} IS NULL) AS BIGINT) AS nulls, "
                     f"CAST({nans} AS BIGINT) AS nans, CAST({distinct} AS BIGINT) AS distinct_values "
                     f"FROM order_lines")
    return "\nUNION ALL\n".join(parts)


DATA_QUALITY_PROFILE_SQL = _profile_sql()


def catalog_conformance_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose product fields disagree with the product catalog, by issue."""
    return quality.catalog_conformance(_lines(spark, tables_dir), tables.sku_catalog(spark, tables_dir))


CATALOG_CONFORMANCE_CHECK_SQL = """
WITH j AS (SELECT l.sku_id, l.department, l.category, l.brand, c.sku_id AS c_sku,
                  c.department AS c_department, c.category AS c_category, c.brand AS c_brand
           FROM order_lines l LEFT JOIN sku_catalog c ON l.sku_id = c.sku_id),
f AS (SELECT
  count(*) FILTER (WHERE sku_id IS NULL) AS null_sku,
  count(*) FILTER (WHERE sku_id IS NOT NULL AND c_sku IS NULL) AS unknown_sku,
  count(*) FILTER (WHERE c_sku IS NOT NULL AND lower(trim(department)) IS DISTINCT FROM lower(trim(c_department)))
    AS department_mismatch,
  count(*) FILTER (WHERE c_sku IS NOT NULL AND lower(trim(category)) IS DISTINCT FROM lower(trim(c_category)))
    AS category_mismatch,
  count(*) FILTER (WHERE c_sku IS NOT NULL AND lower(trim(brand)) IS DISTINCT FROM lower(trim(c_brand)))
    AS brand_mismatch,
  count(*) FILTER (WHERE c_sku IS NOT NULL AND lower(trim(brand)) IS NOT DISTINCT FROM lower(trim(c_brand))
                   AND brand IS DISTINCT FROM c_brand) AS brand_case_only
  FROM j)
SELECT issue, CAST(lines AS BIGINT) AS lines FROM f
UNPIVOT (lines FOR issue IN (null_sku, unknown_sku, department_mismatch, category_mismatch, brand_mismatch,
                             brand_case_only))"""


def brand_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brands and cities stored under spellings that differ only in case or surrounding spaces."""
    return quality.spelling_variants(_lines(spark, tables_dir), ["brand", "city"])


BRAND_SPELLING_VARIANTS_SQL = "\nUNION ALL\n".join(f"""
SELECT '{c}' AS column_name, normal, CAST(count(*) AS BIGINT) AS variants, CAST(sum(n) AS BIGINT) AS lines,
       (array_agg(spelling ORDER BY n DESC, spelling ASC))[1] AS top_spelling
FROM (SELECT {c} AS spelling, lower(trim({c})) AS normal, count(*) AS n FROM order_lines
      WHERE {c} IS NOT NULL GROUP BY 1, 2)
GROUP BY normal HAVING count(*) >= 2""" for c in ["brand", "city"])


def late_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load day: lines, late-arriving lines, early lines and the worst delay in hours."""
    return quality.late_lines(_lines(spark, tables_dir))


LATE_LINE_REPORT_SQL = """
SELECT CAST(ingested_at AS DATE) AS load_date, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE ingested_at > order_datetime + INTERVAL 24 HOUR) AS BIGINT) AS late_lines,
       CAST(count(*) FILTER (WHERE ingested_at < order_datetime) AS BIGINT) AS early_lines,
       max((epoch_us(ingested_at) - epoch_us(order_datetime)) / 3600000000.0) AS max_delay_hours
FROM order_lines GROUP BY 1"""
