"""Queries that train models. The week starting at `cutoff` is held out for evaluation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loadbay.datasets import ORDER_ITEMS, ORDERS, PRODUCTS
from loadbay.models import demand, recommendations, reorders, segments
from loadbay.sources.extracts import read_current

CUTOFF = date(2025, 4, 28)


def predict_reorders(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict next week's reorder probability for each customer and product they have bought."""
    return reorders.predict_reorders(read_current(spark, data_dir, ORDER_ITEMS), cutoff)


def recommend_products(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """For each customer, recommend ten products they have not bought yet."""
    return recommendations.recommend_products(
        read_current(spark, data_dir, ORDER_ITEMS), cutoff
    )


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into four segments by order frequency and order value."""
    return segments.segment_customers(read_current(spark, data_dir, ORDERS))


def forecast_department_demand(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Forecast next week's daily item counts per department from the previous four weeks."""
    return demand.forecast_demand(
        read_current(spark, data_dir, ORDER_ITEMS),
        read_current(spark, data_dir, PRODUCTS),
        cutoff,
    )
