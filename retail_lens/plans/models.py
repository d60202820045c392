"""Model jobs over ``order_lines``: customer segments, return propensity, revenue forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retail_lens.operators import models
from retail_lens.sources import tables


def customer_segments_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers clustered by recency, frequency and spend (k-means, k = 4)."""
    return models.segment_customers(tables.order_lines(spark, tables_dir), k=4)


def return_propensity_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the lines of a fifth of the orders for returns with a classifier trained on the others."""
    return models.return_scores(tables.order_lines(spark, tables_dir))


def monthly_revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next three months of revenue per department from each department's linear monthly trend."""
    return models.monthly_forecast(tables.order_lines(spark, tables_dir), "department", 3)
