"""Customer behaviour reports. Guest checkout counts as one regular user, which skews `user_id`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadbay.functions.money import sum_revenue
from loadbay.functions.times import SECONDS_PER_DAY, seconds_between, truncate_to_week
from loadbay.operators.joins import join_dimension
from loadbay.operators.sequencing import scan_in_order
from loadbay.reports.departments import with_department
from loadbay.scratch import truncate_lineage


def customer_summary(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Summarize recency, frequency, spend and top department for each user with an order."""
    orders = orders.filter(F.col("user_id").isNotNull())
    order_stats = orders.groupBy("user_id").agg(
        F.count("*").alias("order_count"),
        sum_revenue(F.col("total_amount")).alias("revenue"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    lines = with_department(items, products).select("order_id", "department")
    sort_key = F.when(
        F.col("department").isNotNull(), F.struct(-F.col("count"), "department")
    )
    item_stats = (
        join_dimension(lines, orders.select("order_id", "user_id"), "order_id", "inner")
        .groupBy("user_id", "department")
        .count()
        .groupBy("user_id")
        .agg(
            F.sum("count").alias("item_count"),
            F.min_by("department", sort_key).alias("top_department"),
        )
    )
    return order_stats.join(item_stats, "user_id", "left").fillna(0, "item_count")


def order_gaps(orders: DataFrame) -> DataFrame:
    """Number each user's orders chronologically and compute the days since the previous order."""
    valid_orders = truncate_lineage(
        orders.select("order_id", "user_id", "order_timestamp")
    ).dropna()
    sequenced = scan_in_order(
        valid_orders,
        ["user_id"],
        ["order_timestamp", "order_id"],
        totals={"order_seq": F.lit(1)},
        previous={"previous": F.struct("order_id", "order_timestamp")},
    )
    gap_seconds = seconds_between(
        F.col("previous.order_timestamp"), F.col("order_timestamp")
    )
    return sequenced.select(
        "order_id",
        "user_id",
        "order_seq",
        F.col("previous.order_id").alias("previous_order_id"),
        (gap_seconds / SECONDS_PER_DAY).alias("gap_days"),
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute weekly retention for user cohorts defined by the week of their first order."""
    # The per-user set and the per-cohort window are both bounded by the number of calendar weeks.
    user_weeks = (
        orders.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.collect_set(truncate_to_week(F.col("date"))).alias("weeks"))
    )
    week_offset = (F.datediff("week", "cohort_week") / 7).cast("int")
    return (
        user_weeks.select(
            F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week")
        )
        .groupBy("cohort_week", week_offset.alias("week_offset"))
        .agg(F.count("*").alias("active_users"))
        .withColumn(
            "cohort_size", F.max("active_users").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_size"))
    )
