"""Reports on order arrival lag and how late data restates previously reported figures."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadbay.datasets import ORDERS
from loadbay.functions.money import sum_revenue
from loadbay.functions.parsing import parse_timestamp
from loadbay.functions.times import SECONDS_PER_HOUR, seconds_between, to_utc_date
from loadbay.operators.cleaning import (
    apply_schema,
    filter_valid_keys,
    get_latest_per_key,
    get_precedence_order,
)
from loadbay.operators.sequencing import scan_in_order
from loadbay.scratch import truncate_lineage


def arrival_lag(order_history: DataFrame, late_after_hours: float = 48) -> DataFrame:
    """Summarize the hours between order placement and first arrival, per order day.

    The median is exact. It is computed by ranking each day's lags, because Spark's built-in
    `median` would hold all of a day's values in one task.
    """
    valid_rows = filter_valid_keys(order_history, ORDERS)
    placed_at = F.col("placed")
    lag_hours = F.col("hours")
    orders = valid_rows.groupBy("order_id").agg(
        parse_timestamp(
            F.max_by("order_timestamp", F.struct(*get_precedence_order(valid_rows)))
        ).alias("placed"),
        F.min("arrived_at").alias("arrived"),
    )
    lags = truncate_lineage(
        orders.select(
            "order_id",
            to_utc_date(placed_at).alias("order_day"),
            (seconds_between(placed_at, F.col("arrived")) / SECONDS_PER_HOUR).alias(
                "hours"
            ),
        )
    ).filter(lag_hours.isNotNull())
    daily_stats = lags.groupBy("order_day").agg(
        F.count("*").alias("order_count"),
        F.count_if(lag_hours > late_after_hours).alias("late_orders"),
        F.max(lag_hours).alias("max_hours"),
    )
    ranked_lags = scan_in_order(
        lags, ["order_day"], ["hours", "order_id"], totals={"rank": F.lit(1)}
    )
    # The daily stats have one row per calendar day, so they are safe to broadcast.
    return (
        ranked_lags.join(F.broadcast(daily_stats), "order_day")
        .filter((2 * F.col("rank") - F.col("order_count")).between(0, 2))
        .groupBy(*daily_stats.columns)
        .agg(F.avg(lag_hours).alias("median_hours"))
        .select("order_day", "order_count", "late_orders", "median_hours", "max_hours")
    )


def revenue_restatements(order_history: DataFrame) -> DataFrame:
    """Return order count and revenue per `date`, as of each day that data arrived (`known_on`).

    To avoid rebuilding a snapshot for every day, versions with the same validity interval are
    aggregated first, and only those aggregates are exploded over the interval.
    """
    versions = order_history.withColumn("since", to_utc_date(F.col("arrived_at")))
    delivery_days = versions.agg(F.collect_set("since")).scalar()

    # An order has at most one end-of-day version per calendar day, which bounds the window size.
    end_of_day_versions = get_latest_per_key(
        filter_valid_keys(versions, ORDERS), "order_id", "since"
    )
    valid_from = to_utc_date(F.col("arrived_at"))
    valid_to = F.lead(valid_from).over(
        Window.partitionBy("order_id").orderBy("arrived_at")
    )
    interval_totals = (
        apply_schema(end_of_day_versions, ORDERS.schema)
        .withColumns({"since": valid_from, "until": valid_to})
        .groupBy("date", "since", "until")
        .agg(
            F.count("*").alias("order_count"),
            sum_revenue(F.col("total_amount")).alias("revenue"),
        )
    )
    days_in_interval = F.filter(
        "delivery_days",
        lambda day: (day >= F.col("since")) & ~(day >= F.col("until")).eqNullSafe(True),
    )
    return (
        interval_totals.withColumn("delivery_days", delivery_days)
        .withColumn("known_on", F.explode(days_in_interval))
        .groupBy("known_on", "date")
        .agg(
            F.sum("order_count").alias("order_count"), F.sum("revenue").alias("revenue")
        )
    )
