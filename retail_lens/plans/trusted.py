"""The sales-lines table that reports can trust."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retail_lens.operators import trusted
from retail_lens.plans.sql_parts import nan_to_null
from retail_lens.session import output_folder
from retail_lens.sources import storage, tables

COLUMNS = ["order_id", "line_no", "order_datetime", "city", "department", "category", "brand", "sku_id", "user_id",
           "gender", "nationality_group", "quantity", "line_value_aed", "returned", "return_value_aed"]


def trusted_table(spark: SparkSession, tables_dir: str, columns: list[str] | None = None,
                  output_dir: str | None = None) -> DataFrame:
    """One corrected row per order line, spellings unified, product and customer gaps filled; written as a table.

    Only ``columns`` are written, or all.  The city spellings are written first, so that Spark knows their
    size when it plans the join.
    """
    lines = tables.order_lines(spark, tables_dir)
    folder = output_folder(spark, "trusted_lines", output_dir)
    cities = storage.write_table(trusted.common_spellings(lines, "city"), f"{folder}/city_spellings")
    result = trusted.trusted_lines(lines, tables.line_corrections(spark, tables_dir),
                                   tables.sku_catalog(spark, tables_dir), tables.customer_profiles(spark, tables_dir),
                                   cities)
    return storage.write_table(result.select(*columns or result.columns), f"{folder}/lines")


def trusted_sales_lines(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The sales lines that reports can trust, with the fields that they use."""
    return trusted_table(spark, tables_dir, output_dir=output_dir).select(*COLUMNS)


TRUSTED_SALES_LINES_SQL = f"""
WITH b AS (SELECT * FROM order_lines
           QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY ingested_at DESC) = 1),
w AS (SELECT * FROM line_corrections
      QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY corrected_at DESC, correction_id DESC) = 1),
v AS (SELECT * FROM customer_profiles WHERE user_id IS NOT NULL AND updated_at IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY user_id, updated_at ORDER BY source DESC NULLS LAST,
        gender DESC NULLS LAST, nationality_group DESC NULLS LAST, age DESC NULLS LAST,
        loyalty_member DESC NULLS LAST) = 1),
s AS (SELECT trim(city) AS spelling, count(*) AS n FROM order_lines WHERE city IS NOT NULL GROUP BY 1),
c AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY lower(spelling) ORDER BY n DESC, spelling) = 1),
p AS (SELECT b.*, coalesce(b.gender, v.gender) AS g, coalesce(b.nationality_group, v.nationality_group) AS nat
      FROM b ASOF LEFT JOIN v ON b.user_id = v.user_id AND b.order_datetime >= v.updated_at)
SELECT p.order_id, p.line_no, p.order_datetime, c.spelling AS city,
       coalesce(k.department, trim(p.department)) AS department, coalesce(k.category, trim(p.category)) AS category,
       coalesce(k.brand, trim(p.brand)) AS brand, p.sku_id, p.user_id,
       CASE WHEN lower(trim(g)) IN ('m', 'male') THEN 'Male' WHEN lower(trim(g)) IN ('f', 'female') THEN 'Female'
            WHEN g IS NOT NULL THEN 'Unspecified' END AS gender,
       nat AS nationality_group, p.quantity,
       {nan_to_null("coalesce(w.line_value_aed, p.line_value_aed)")} AS line_value_aed,
       coalesce(w.returned, p.returned) AS returned,
       {nan_to_null("coalesce(w.return_value_aed, p.return_value_aed)")} AS return_value_aed
FROM p LEFT JOIN w ON w.order_id = p.order_id AND w.line_no = p.line_no
LEFT JOIN sku_catalog k ON k.sku_id = p.sku_id
LEFT JOIN c ON lower(c.spelling) = lower(trim(p.city))"""
