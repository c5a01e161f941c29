"""Reports on orders and revenue over time, built from the curated tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.functions.money import finite_or_null, sum_revenue
from loadbay.functions.times import to_utc_date, get_utc_hour
from loadbay.operators.joins import join_dimension
from loadbay.scratch import truncate_lineage


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Return order count, revenue, average order value and distinct buyers per booking date."""
    amount = F.col("total_amount")
    return orders.groupBy("date").agg(
        F.count("*").alias("order_count"),
        sum_revenue(amount).alias("revenue"),
        F.avg(finite_or_null(amount)).alias("average_amount"),
        F.count_distinct("user_id").alias("buyer_count"),
    )


def revenue_trend(orders: DataFrame) -> DataFrame:
    """Return daily revenue with trailing 7-day, month-to-date and same-day-last-week figures."""
    daily_totals = (
        orders.filter(F.col("date").isNotNull())
        .groupBy(F.col("date").alias("booked"))
        .agg(sum_revenue(F.col("total_amount")).alias("amount"))
    )
    # Explode each day's revenue over that day and the next 30, enough to cover the longest month.
    day_offset, amount = F.col("age"), F.col("amount")
    return (
        daily_totals.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(30))))
        .withColumn("date", F.date_add("booked", day_offset))
        .groupBy("date")
        .agg(
            F.sum(F.when(day_offset == 0, amount)).alias("revenue"),
            F.sum(F.when(day_offset < 7, amount)).alias("revenue_7d"),
            F.sum(F.when(day_offset < F.dayofmonth("date"), amount)).alias(
                "month_to_date"
            ),
            F.sum(F.when(day_offset == 7, amount)).alias("week_earlier"),
        )
        .filter(F.col("revenue").isNotNull())
    )


def orders_by_weekday_hour(orders: DataFrame) -> DataFrame:
    """Return order count and revenue by the order timestamp's UTC weekday (Monday is 1) and hour."""
    placed_at = F.col("order_timestamp")
    group_keys = [
        (F.weekday(to_utc_date(placed_at)) + 1).alias("weekday"),
        get_utc_hour(placed_at).alias("hour"),
    ]
    return (
        orders.groupBy(*group_keys)
        .agg(
            F.count(placed_at).alias("order_count"),
            sum_revenue(F.col("total_amount")).alias("revenue"),
        )
        .filter(F.col("order_count") > 0)
    )


def order_value_percentiles(
    orders: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 10_000
) -> DataFrame:
    """Return approximate order value percentiles per day, with a rank error of 1 / `accuracy`."""
    amount = finite_or_null(F.col("total_amount"))
    estimates = F.percentile_approx(
        amount, [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        orders.filter(amount.isNotNull())
        .groupBy("date")
        .agg(
            F.count("*").alias("order_count"),
            *[
                estimates[index].alias(f"p{percentile}")
                for index, percentile in enumerate(percentiles)
            ],
        )
    )


def basket_sizes(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return order count, share of orders and average order value per basket size."""
    item_counts = items.groupBy("order_id").agg(F.count("*").alias("basket_size"))
    size_stats = truncate_lineage(
        orders.join(item_counts, "order_id", "left")
        .fillna(0, "basket_size")
        .groupBy("basket_size")
        .agg(
            F.count("*").alias("order_count"),
            F.avg(finite_or_null(F.col("total_amount"))).alias("average_amount"),
        )
    )
    share = F.col("order_count") / size_stats.agg(F.sum("order_count")).scalar()
    return size_stats.select(
        "basket_size", "order_count", share.alias("share"), "average_amount"
    )


def order_lines(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Enrich each item with its order and product columns, which are null when unmatched."""
    item_columns = ["id", "order_id", "product_id", "add_to_cart_order", "reordered"]
    order_columns = ["user_id", "order_timestamp", "total_amount"]
    product_columns = ["product_name", "department"]
    enriched = join_dimension(
        items.select(*item_columns, "date"),
        orders.select("order_id", *order_columns),
        "order_id",
    )
    enriched = join_dimension(
        enriched, products.select("product_id", *product_columns), "product_id"
    )
    return enriched.select(*item_columns, *order_columns, *product_columns, "date")
