"""Jobs over raw CSV sales extracts (``csv_uploads``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_lens.functions.text import CSV_FIELD, MISSING_TOKENS
from retail_lens.session import output_folder
from retail_lens.sources import storage, tables, uploads


def conform_upload_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each upload, which header column plays each sales role."""
    return uploads.resolve_roles(tables.csv_uploads(spark, tables_dir))


_ROLE_ROWS = ",\n  ".join(
    [f"('{role}', {tier}, '{uploads.spelling_pattern(sp)}', NULL)" for role, tier, sp in uploads.ROLE_SPELLINGS]
    + [f"('{role}', 0, NULL, '{text}')" for role, text in uploads.EXACT_ROLES])

_CELLS_SQL = f"""
h AS (SELECT upload_id, regexp_extract_all(',' || raw_line, '{CSV_FIELD}', 1) AS f
      FROM csv_uploads WHERE line_no = 1),
raw AS (SELECT upload_id, CAST(i AS INTEGER) AS position, f[i] AS cell FROM h, generate_series(1, len(h.f)) t(i)),
cells AS (SELECT upload_id, position,
                 trim(CASE WHEN regexp_full_match(cell, '(?s)".*"') THEN replace(cell[2:-2], '""', '"')
                           ELSE cell END) AS header FROM raw),
r(role, tier, pattern, exact) AS (VALUES
  {_ROLE_ROWS}),
hits AS (SELECT c.upload_id, r.role, c.header, c.position, r.tier FROM cells c JOIN r
         ON (r.pattern IS NOT NULL AND regexp_full_match(lower(c.header), r.pattern))
         OR (r.exact IS NOT NULL AND c.header = r.exact)),
roles AS (SELECT upload_id, role, arg_min(header, [tier, position]) AS header,
                 CAST(arg_min(position, [tier, position]) AS INTEGER) AS position
          FROM hits GROUP BY 1, 2)"""

CONFORM_UPLOAD_HEADERS_SQL = f"""
WITH {_CELLS_SQL}
SELECT upload_id, role, header, position FROM roles"""


def load_sales_upload(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Typed sales lines from raw extracts; invalid lines quarantined, all lines returned.

    One write splits the lines by status: valid lines form the prepared
    lines table, invalid ones (upload id and line number kept) the
    quarantine.
    """
    loaded = uploads.load_lines(tables.csv_uploads(spark, tables_dir))
    folder = output_folder(spark, "uploaded_lines", output_dir)
    with_status = loaded.withColumn("status", F.when(F.col("valid"), F.lit("prepared")).otherwise(F.lit("quarantine")))
    storage.write_table(with_status, folder, partition_by=["status"])
    return spark.read.parquet(folder).drop("status")


_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
_ISO = r"\d{4}-\d{2}-\d{2}([ T]\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?"


def _value(role: str) -> str:
    return (f"(CASE WHEN p_{role} IS NOT NULL AND d.f[p_{role}] NOT IN ({_TOKENS}) "
            f"THEN d.f[p_{role}] END)")


LOAD_SALES_UPLOAD_SQL = f"""
WITH {_CELLS_SQL},
pos AS (SELECT upload_id,
          max(position) FILTER (WHERE role = 'order_id') AS p_order_id,
          max(position) FILTER (WHERE role = 'order_datetime') AS p_order_datetime,
          max(position) FILTER (WHERE role = 'customer_id') AS p_customer_id,
          max(position) FILTER (WHERE role = 'city') AS p_city,
          max(position) FILTER (WHERE role = 'department') AS p_department,
          max(position) FILTER (WHERE role = 'quantity') AS p_quantity,
          max(position) FILTER (WHERE role = 'unit_price') AS p_unit_price,
          max(position) FILTER (WHERE role = 'discount') AS p_discount,
          max(position) FILTER (WHERE role = 'line_value') AS p_line_value
        FROM roles GROUP BY 1),
d0 AS (SELECT u.upload_id, u.line_no,
              list_transform(regexp_extract_all(',' || u.raw_line, '{CSV_FIELD}', 1),
                             lambda x: CASE WHEN regexp_full_match(x, '(?s)".*"') THEN replace(x[2:-2], '""', '"')
                                       ELSE x END) AS f
       FROM csv_uploads u WHERE u.line_no > 1 AND trim(u.raw_line) <> ''),
d AS (SELECT d0.*, pos.* EXCLUDE (upload_id) FROM d0 LEFT JOIN pos USING (upload_id)),
v AS (SELECT upload_id, line_no, p_line_value, p_discount,
             {_value('order_id')} AS order_id, {_value('order_datetime')} AS dt_raw,
             {_value('customer_id')} AS customer_id, {_value('city')} AS city,
             {_value('department')} AS department, {_value('quantity')} AS q_raw,
             {_value('unit_price')} AS up_raw, {_value('discount')} AS disc_raw, {_value('line_value')} AS lv_raw
      FROM d),
t AS (SELECT *,
        coalesce(CASE WHEN regexp_full_match(trim(dt_raw), '{_ISO}') THEN TRY_CAST(trim(dt_raw) AS TIMESTAMP) END,
                 try_strptime(trim(dt_raw), '%m/%d/%Y %H:%M'), try_strptime(trim(dt_raw), '%d/%m/%Y %H:%M'),
                 try_strptime(trim(dt_raw), '%b %d, %Y')) AS order_datetime,
        TRY_CAST(trim(q_raw) AS INTEGER) AS quantity, TRY_CAST(trim(up_raw) AS DOUBLE) AS unit_price,
        TRY_CAST(trim(disc_raw) AS DOUBLE) AS discount, TRY_CAST(trim(lv_raw) AS DOUBLE) AS line_value
      FROM v)
SELECT upload_id, line_no, order_id, order_datetime, customer_id, city, department, quantity, unit_price, discount,
       CAST(CASE WHEN p_line_value IS NOT NULL THEN line_value
                 WHEN p_discount IS NOT NULL THEN quantity * unit_price - discount
                 ELSE quantity * unit_price END AS DOUBLE) AS revenue,
       (dt_raw IS NULL OR order_datetime IS NOT NULL) AND (q_raw IS NULL OR quantity IS NOT NULL)
       AND (up_raw IS NULL OR unit_price IS NOT NULL) AND (disc_raw IS NULL OR discount IS NOT NULL)
       AND (lv_raw IS NULL OR line_value IS NOT NULL) AS valid
FROM t"""
