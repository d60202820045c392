"""Parquet tables of the sales domain.

``tables_dir`` holds one parquet dataset per table, named ``<table>.parquet``
(a single file or a folder of part files).  Reads are lazy, so filters and
column selections of the operators reach the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ORDER_LINES = "order_lines"
CSV_UPLOADS = "csv_uploads"
LINE_CORRECTIONS = "line_corrections"
CUSTOMER_PROFILES = "customer_profiles"
SKU_CATALOG = "sku_catalog"


#: The sales-line schema as delivered: the data dictionary's 35 columns plus
#: the line number within the order and the load time.
ORDER_LINES_SCHEMA = [
    ("order_id", "string"), ("order_datetime", "timestamp_ntz"), ("channel", "string"),
    ("store_format", "string"), ("city", "string"), ("city_zone", "string"), ("department", "string"),
    ("category", "string"), ("brand", "string"), ("sku_id", "string"), ("base_unit_price_aed", "double"),
    ("discount_aed", "double"), ("unit_price_after_discount_aed", "double"), ("quantity", "int"),
    ("line_value_aed", "double"), ("promo_used", "int"), ("promo_code_type", "string"),
    ("ad_channel", "string"), ("campaign", "string"), ("payment_method", "string"),
    ("device_type", "string"), ("delivery_type", "string"), ("basket_size_items", "int"),
    ("returned", "int"), ("return_reason", "string"), ("return_value_aed", "double"),
    ("stock_out_flag", "int"), ("loyalty_member", "int"), ("user_id", "string"), ("age", "int"),
    ("gender", "string"), ("nationality_group", "string"), ("hour_of_day", "int"),
    ("day_of_week", "string"), ("order_month", "string"), ("line_no", "int"),
    ("ingested_at", "timestamp_ntz"),
]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ORDER_LINES)


def csv_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CSV_UPLOADS)


def line_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LINE_CORRECTIONS)


def customer_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CUSTOMER_PROFILES)


def sku_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SKU_CATALOG)
