"""Sales lines as headed CSV files: written, and loaded back by what their headers say."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_lens.functions.text import MISSING_TOKENS
from retail_lens.plans.sql_parts import AGE_BAND, MONTH, nan_to_null
from retail_lens.session import ensure_checkpoint_dir, output_folder
from retail_lens.sources import sales_csv, tables
from retail_lens.sources.csv_export import export_csv

ROLES = ["customer_id", "city", "brand", "quantity", "unit_price", "discount", "line_value"]
DERIVED = ["order_date", "order_month", "day_of_week", "hour_of_day", "age_group"]
COLUMNS = ["order_id", "line_no", "ingested_at", "order_datetime", *ROLES, "device_type", "campaign", "return_reason", *DERIVED]

#: Types that the values of a file alone do not tell.
TYPES = {"line_no": "int", "ingested_at": "timestamp_ntz", "quantity": "int", "unit_price": "double", "discount": "double",
         "line_value": "double"}


def load_sales(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Order lines exported as headed CSV files and loaded back, their columns named by role."""
    ensure_checkpoint_dir(spark)
    folder = output_folder(spark, "sales_files", output_dir)
    export_csv(tables.order_lines(spark, tables_dir), folder)
    lines, roles = sales_csv.load_sales(spark, folder, missing=MISSING_TOKENS)
    played = {role: roles[role] for role in ["order_id", "order_datetime", *ROLES]}
    lines = sales_csv.conform_schema(lines, played, [c for c in COLUMNS if c not in played])
    return lines.select(*[F.col(c).cast(TYPES[c]) if c in TYPES else F.col(c) for c in COLUMNS])


def _text(column: str) -> str:
    tokens = ", ".join(f"'{t}'" for t in MISSING_TOKENS)
    return f"CASE WHEN {column} NOT IN ({tokens}) THEN {column} END"


LOAD_SALES_SQL = f"""
SELECT {_text('order_id')} AS order_id, line_no, ingested_at, order_datetime, {_text('user_id')} AS customer_id,
       {_text('city')} AS city, {_text('brand')} AS brand, quantity,
       {nan_to_null('unit_price_after_discount_aed')} AS unit_price, {nan_to_null('discount_aed')} AS discount,
       {nan_to_null('line_value_aed')} AS line_value, {_text('device_type')} AS device_type,
       {_text('campaign')} AS campaign, {_text('return_reason')} AS return_reason,
       CAST(order_datetime AS DATE) AS order_date, {MONTH} AS order_month, dayname(order_datetime) AS day_of_week,
       CAST(hour(order_datetime) AS INTEGER) AS hour_of_day, {AGE_BAND} AS age_group
FROM order_lines"""
