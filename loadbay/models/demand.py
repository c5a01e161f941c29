"""Forecast daily demand as a per-department level times store-wide day-of-week seasonality."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.reports.departments import with_department
from loadbay.scratch import truncate_lineage

# Exponential decay factor: the weight of a week's sales relative to the following week.
WEEKLY_DECAY = 0.8


def forecast_demand(
    items: DataFrame,
    products: DataFrame,
    cutoff: date,
    history_weeks: int = 4,
    horizon_days: int = 7,
) -> DataFrame:
    """Return `forecast` and `actual` item counts per department and day, starting at `cutoff`.

    Recent weeks are weighted more heavily. Day-of-week seasonality is pooled across departments,
    because a few weeks of data for a small department are too noisy to estimate it separately.
    """
    start_date = cutoff - timedelta(weeks=history_weeks)
    end_date = cutoff + timedelta(days=horizon_days - 1)
    sales = truncate_lineage(
        with_department(
            items.filter(F.col("date").between(start_date, end_date)), products
        )
        .dropna(subset="department")
        .groupBy("department", "date")
        .agg(F.count("*").alias("actual"))
    )

    weeks_back = F.floor((F.datediff(F.lit(cutoff), "date") - 1) / 7)
    total_weight = sum(WEEKLY_DECAY**weeks for weeks in range(history_weeks))
    weighted_sales = F.sum(F.col("actual") * WEEKLY_DECAY**weeks_back / total_weight)
    history = sales.filter(F.col("date") < cutoff)
    levels = history.groupBy("department").agg(weighted_sales.alias("per_week"))
    seasonality = history.groupBy(F.weekday("date").alias("weekday")).agg(
        weighted_sales.alias("per_weekday")
    )
    weekday_share = F.col("per_weekday") / history.agg(weighted_sales).scalar()
    return (
        levels.withColumn("date", F.explode(F.sequence(F.lit(cutoff), F.lit(end_date))))
        .join(seasonality, F.weekday("date") == F.col("weekday"), "left")
        .select(
            "department", "date", (F.col("per_week") * weekday_share).alias("forecast")
        )
        .join(sales, ["department", "date"], "left")
        .fillna(0, ["forecast", "actual"])
    )
