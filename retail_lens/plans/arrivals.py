"""Jobs over arriving lines: the exactly-once load and the streaming aggregates.

Each job replays the history of ``order_lines`` as arrivals: the first half of the ingest days lands, the
stream processes it and stops, the rest lands, and the stream restarts from its checkpoint.  The result is
what the restarted stream's sink holds.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retail_lens.plans.sql_parts import MONTH, REVENUE
from retail_lens.session import output_folder
from retail_lens.sources import tables
from retail_lens.streaming import jobs
from retail_lens.streaming.incremental import land_lines, landed_stream, load_landed_lines
from retail_lens.streaming.jobs import read_batches
from retail_lens.streaming.refunds import read_checked_refunds, start_refund_check


#: Ingest days that a replay loads at a time.
REPLAYED_DAYS = 200


def _halves(lines: DataFrame) -> list[tuple[dt.date | None, dt.date | None]]:
    """First day and day after the last of the two halves of the days that have lines; None is open."""
    days = [r.day for r in lines.select(F.to_date("ingested_at").alias("day")).distinct().sort("day").collect()]
    middle = days[len(days) // 2] if days else None
    return [(None, middle), (middle, None)] if middle else [(None, None)]


def _replay(spark: SparkSession, tables_dir: str, run: str, process: Callable[[str, StructType], object]) -> None:
    """Let the history land below ``run`` in two parts, and ``process`` the landing folder after each."""
    lines, landing = tables.order_lines(spark, tables_dir), f"{run}/landing"
    for since, until in _halves(lines):
        land_lines(lines, landing, since, until)
        process(landing, lines.schema)


def incremental_line_load(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load all lines by ingest day into a table partitioned by purchase month, stopped and restarted in between.

    For scheduled loads call ``streaming.incremental.load_landed_lines`` on the folder where lines land.
    """
    run = output_folder(spark, "incremental_load", output_dir)
    _replay(spark, tables_dir, run, lambda landing, schema: load_landed_lines(
        spark, landing, f"{run}/table", schema, days_per_batch=REPLAYED_DAYS))
    loaded = read_batches(spark, f"{run}/table/lines", tables.order_lines(spark, tables_dir).schema)
    return loaded.select("order_id", "line_no", "ingested_at", "sku_id", "line_value_aed")


INCREMENTAL_LINE_LOAD_SQL = "SELECT order_id, line_no, ingested_at, sku_id, line_value_aed FROM order_lines"


def _stream(spark: SparkSession, tables_dir: str, job: str,
            start: Callable[[DataFrame, str, str], object], output_dir: str | None = None) -> str:
    """Run a streaming job over the replayed history; returns the folder of its sink."""
    run = output_folder(spark, job, output_dir)
    _replay(spark, tables_dir, run, lambda landing, schema: start(
        landed_stream(spark, landing, schema), f"{run}/sink", f"{run}/checkpoint"))
    return f"{run}/sink"


def streaming_hourly_revenue(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Lines and revenue per purchase hour, maintained by a restartable stream."""
    sink = _stream(spark, tables_dir, "streaming_hourly_revenue", jobs.start_hourly_revenue, output_dir)
    return jobs.read_hourly_revenue(spark, sink)


STREAMING_HOURLY_REVENUE_SQL = f"""
SELECT date_trunc('hour', order_datetime) AS window_start, CAST(count(*) AS BIGINT) AS lines,
       CAST(coalesce(sum({REVENUE}), 0) AS DOUBLE) AS revenue
FROM order_lines WHERE order_datetime IS NOT NULL GROUP BY 1"""


def streaming_monthly_kpis(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Per-month revenue, units, lines and distinct customers, maintained by restartable streams."""
    sink = _stream(spark, tables_dir, "streaming_monthly_kpis", jobs.start_monthly_kpis, output_dir)
    return jobs.read_monthly_kpis(spark, sink)


STREAMING_MONTHLY_KPIS_SQL = f"""
SELECT {MONTH} AS order_month, CAST(coalesce(sum({REVENUE}), 0) AS DOUBLE) AS revenue,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT user_id) AS BIGINT) AS customers
FROM order_lines GROUP BY 1"""


def streaming_dedupe_lines(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Each order line once, its first delivery, appended to a clean lines table by a stream."""
    sink = _stream(spark, tables_dir, "streaming_dedupe_lines", jobs.start_dedupe, output_dir)
    return jobs.read_batch_rows(spark, sink, jobs.DEDUPED_SCHEMA)


STREAMING_DEDUPE_LINES_SQL = """
SELECT order_id, line_no, ingested_at, sku_id, line_value_aed FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id, line_no ORDER BY ingested_at) AS rn FROM order_lines)
WHERE rn = 1"""


def streaming_new_customers(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Each customer once, when first seen, appended to a table by a stream."""
    sink = _stream(spark, tables_dir, "streaming_new_customers", jobs.start_new_customers, output_dir)
    return jobs.read_batch_rows(spark, sink, jobs.NEW_CUSTOMER_SCHEMA)


STREAMING_NEW_CUSTOMERS_SQL = """
WITH f AS (SELECT user_id, min(ingested_at) AS first_ingested_at FROM order_lines WHERE user_id IS NOT NULL
           GROUP BY 1)
SELECT f.user_id, f.first_ingested_at, min(l.order_id) AS first_order_id, min(l.order_datetime) AS first_order_at
FROM f JOIN order_lines l ON l.user_id = f.user_id AND l.ingested_at = f.first_ingested_at
GROUP BY 1, 2"""


def streaming_watermarked_hourly_revenue(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Hourly revenue with a two-day watermark on purchase time; lines arriving later are dropped."""
    sink = _stream(spark, tables_dir, "streaming_watermarked_hourly_revenue", jobs.start_watermarked_hourly, output_dir)
    rows = jobs.read_batch_rows(spark, sink, "window_start timestamp_ntz, window_end timestamp_ntz, "
                                             "lines bigint, revenue double")
    return rows.select("window_start", "window_end", F.col("lines").cast("bigint"), F.col("revenue").cast("double"))


def streaming_refund_check(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every refund with its latest sale of the 30 days before it, and whether it refunds more than that.

    Sales and corrections arrive side by side; the streams that match them are stopped and restarted in between.
    """
    run = output_folder(spark, "streaming_refund_check", output_dir)
    sales = tables.order_lines(spark, tables_dir).select("order_id", "line_no", "ingested_at", "line_value_aed")
    corrections = tables.line_corrections(spark, tables_dir)
    for since, until in _halves(sales):
        land_lines(sales, f"{run}/sales", since, until)
        land_lines(corrections, f"{run}/corrections", since, until, time="corrected_at")
        start_refund_check(landed_stream(spark, f"{run}/corrections", corrections.schema),
                           landed_stream(spark, f"{run}/sales", sales.schema), f"{run}/sink", f"{run}/checkpoint")
    return read_checked_refunds(spark, f"{run}/sink")


STREAMING_REFUND_CHECK_SQL = """
WITH refund AS (SELECT DISTINCT correction_id, order_id, line_no, corrected_at,
                       CASE WHEN lower(CAST(return_value_aed AS VARCHAR)) NOT LIKE '%nan%' THEN return_value_aed END AS refunded
                FROM line_corrections WHERE action = 'return'),
sale AS (SELECT DISTINCT order_id, line_no, ingested_at,
                CASE WHEN lower(CAST(line_value_aed AS VARCHAR)) NOT LIKE '%nan%' THEN line_value_aed END AS value
         FROM order_lines),
matched AS (SELECT r.*, s.ingested_at, s.value,
                   row_number() OVER (PARTITION BY correction_id ORDER BY s.ingested_at DESC NULLS LAST) AS place
            FROM refund r LEFT JOIN sale s ON s.order_id = r.order_id AND s.line_no = r.line_no
             AND s.ingested_at BETWEEN r.corrected_at - INTERVAL 720 HOUR AND r.corrected_at)
SELECT correction_id, order_id, line_no, ingested_at AS sale_ingested_at, value AS sale_value_aed,
       CASE WHEN ingested_at IS NULL THEN 'no_recent_sale' WHEN refunded IS NULL OR value IS NULL THEN 'unknown'
            WHEN refunded > value THEN 'too_high' ELSE 'ok' END AS status
FROM matched WHERE place = 1"""
