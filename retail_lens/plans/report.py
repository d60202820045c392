"""The dashboard as one long table: for a selection of sales lines and for every uploaded extract."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_lens.functions.columns import age_band, nan_to_null
from retail_lens.operators.features import derive_line_value
from retail_lens.operators.filters import apply_filters
from retail_lens.operators.panels import NUMBERS, TEXTS, abilities, panel_rows, supported
from retail_lens.plans import dashboard, orders
from retail_lens.session import ensure_checkpoint_dir
from retail_lens.sources import tables, uploads
from retail_lens.sources.roles import resolve_roles


def executive_report(lines: DataFrame, selection: dict[str, list[str]] | None = None,
                     overrides: dict[str, str | None] | None = None) -> DataFrame:
    """Every dashboard panel whose columns exist, for one facet selection.

    Rows ``(panel, key1, key2, metric, value, text)``: one per panel row and figure, where ``text`` is a
    caption.  Columns are found by their headers; ``overrides`` names them otherwise.  Revenue is
    quantity x price - discount where its column is absent.
    """
    roles = resolve_roles(lines.columns, overrides)
    present = F.array(*[F.lit(r) for r, column in roles.items() if column]).cast("array<string>")
    if not roles["line_value"] and roles["quantity"] and roles["unit_price"]:
        lines = derive_line_value(lines, roles["quantity"], roles["unit_price"], roles["discount"])
        roles["line_value"] = "line_value"
    if roles["age"] and not roles["age_group"]:
        lines = lines.withColumn("age_group", age_band(roles["age"]))
        roles["age_group"] = "age_group"
    selected = apply_filters(lines, selection or {})
    sources = roles | {"revenue": roles["line_value"], "user_id": roles["customer_id"]}

    def field(name: str, kind: str) -> Column:
        column = F.col(sources[name]) if sources[name] else F.lit("" if name == "user_id" else None)
        return (nan_to_null(column.cast(kind)) if kind == "double" else column.cast(kind)).alias(name)

    standard = selected.select(*[field(c, "string") for c in TEXTS], *[field(c, "double") for c in NUMBERS],
                               field("order_datetime", "timestamp_ntz"))
    return supported(panel_rows(standard, measure_name=roles["line_value"] or "revenue"), abilities(present))


#: The facet selection of the in-store and app report.
REPORT_SELECTION = {"channel": ["In-Store POS", "Online App"]}


def executive_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The executive report over ``order_lines`` for in-store and app sales."""
    return executive_report(tables.order_lines(spark, tables_dir), REPORT_SELECTION)


def executive_report_panels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The figures of the executive report for two cities, without captions."""
    return executive_report(tables.order_lines(spark, tables_dir), {"city": orders.SHARE_CITIES}).drop("text")


#: Panel -> its own SQL, its key columns and its figures.
PANEL_SQL = {
    "sales_kpis": (dashboard.SALES_KPIS_SQL, [],
                   ["total_revenue", "avg_order_value", "total_units", "avg_units_per_order"]),
    "customer_kpis": (dashboard.CUSTOMER_KPIS_SQL, [], ["unique_customers", "repeat_customer_rate"]),
    "top_departments_by_revenue": (dashboard.TOP_DEPARTMENTS_BY_REVENUE_SQL, ["rank", "department"], ["value"]),
    "top_cities_by_revenue": (dashboard.TOP_CITIES_BY_REVENUE_SQL, ["rank", "city"], ["value"]),
    "top_brands_by_revenue": (dashboard.TOP_BRANDS_BY_REVENUE_SQL, ["rank", "brand"], ["value"]),
    "top_categories_by_units": (dashboard.TOP_CATEGORIES_BY_UNITS_SQL, ["rank", "category"], ["units"]),
    "top_contributor_by_dimension": (dashboard.TOP_CONTRIBUTOR_BY_DIMENSION_SQL, ["dimension", "key"],
                                     ["value", "share_pct"]),
    "category_gender_split": (dashboard.CATEGORY_GENDER_SPLIT_SQL, ["category", "gender"], ["value"]),
    "category_pareto": (dashboard.CATEGORY_PARETO_SQL, ["rank", "category"], ["value", "cumulative_pct"]),
    "monthly_revenue_trend": (dashboard.MONTHLY_REVENUE_TREND_SQL, ["order_month"], ["value"]),
    "gender_age_revenue": (dashboard.GENDER_AGE_REVENUE_SQL, ["gender", "age_group"], ["value"]),
    "avg_line_value_by_segment": (dashboard.AVG_LINE_VALUE_BY_SEGMENT_SQL, ["dimension", "key"], ["aov"]),
    "price_quantity_fit": (dashboard.PRICE_QUANTITY_FIT_SQL, [],
                           ["n", "slope", "intercept", "r2", "min_price", "max_price"]),
    "weekday_revenue_profile": (dashboard.WEEKDAY_REVENUE_PROFILE_SQL, ["day_index"], ["value"]),
    "hourly_revenue_profile": (dashboard.HOURLY_REVENUE_PROFILE_SQL, ["hour_of_day"], ["value"]),
    "weekday_hour_matrix": (dashboard.WEEKDAY_HOUR_MATRIX_SQL, ["day_index", "hour_of_day"], ["value"]),
    "city_store_format_matrix": (dashboard.CITY_STORE_FORMAT_MATRIX_SQL, ["city", "store_format"], ["value"]),
    "channel_share_with_others": (dashboard.CHANNEL_SHARE_WITH_OTHERS_SQL, ["rank", "key"], ["value", "share_pct"]),
    "nationality_share_with_others": (dashboard.NATIONALITY_SHARE_WITH_OTHERS_SQL, ["rank", "key"],
                                      ["value", "share_pct"]),
    "discount_response": (f"SELECT *, row_number() OVER (ORDER BY discount) AS place "
                          f"FROM ({dashboard.DISCOUNT_RESPONSE_SQL})", ["place"], ["discount", "aov"]),
    "order_revenue_histogram": (orders.ORDER_REVENUE_HISTOGRAM_SQL, ["bin"], ["lower", "upper", "count"]),
    "order_units_histogram": (orders.ORDER_UNITS_HISTOGRAM_SQL, ["bin"], ["lower", "upper", "count"]),
    "new_customer_share_by_month": (orders.NEW_CUSTOMER_SHARE_BY_MONTH_SQL, ["order_month"],
                                    ["new_customer_share", "orders"]),
}


def long_panel_sql(panel: str, figures: list[str] | None = None) -> str:
    """A panel's own SQL, turned into one row per figure."""
    sql, keys, metrics = PANEL_SQL[panel]
    key1, key2 = [f"CAST({k} AS VARCHAR)" for k in keys] + ["CAST(NULL AS VARCHAR)"] * (2 - len(keys))
    return "\nUNION ALL\n".join(
        f"SELECT '{panel}' AS panel, {key1} AS key1, {key2} AS key2, '{m}' AS metric, CAST({m} AS DOUBLE) AS value "
        f"FROM ({sql})" for m in figures or metrics)


EXECUTIVE_REPORT_PANELS_SQL = (
    "WITH order_lines AS (SELECT * FROM main.order_lines WHERE city IN ('Marsa Nahr', 'Wadi Sahil'))\n"
    + "\nUNION ALL\n".join(long_panel_sql(p) for p in PANEL_SQL))


def upload_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard of every uploaded extract, with the panels that its columns allow.

    Invalid lines are left out.  All extracts are computed together, from lines that are parsed once.
    """
    ensure_checkpoint_dir(spark)
    raw = tables.csv_uploads(spark, tables_dir)
    roles = uploads.resolve_roles(raw)
    lines = uploads.typed_lines(raw, roles).where("valid")
    named = F.array_contains("roles", "customer_id")
    banded = F.array_contains("roles", "age_group")
    standard = lines.withColumns({
        "user_id": F.when(named, F.col("customer_id")).otherwise(""),
        "age_group": F.when(banded, F.col("age_group")).otherwise(age_band("age")),
        **{c: nan_to_null(F.col(c).cast("double")) for c in NUMBERS}})
    parsed = standard.select("upload_id", "order_datetime", *TEXTS, *NUMBERS).checkpoint()
    able = roles.groupBy("upload_id").agg(abilities(F.collect_set("role")).alias("able"))
    rows = panel_rows(parsed, by=("upload_id",))
    return supported(rows.join(able, "upload_id"), F.col("able")).drop("able", "text")
