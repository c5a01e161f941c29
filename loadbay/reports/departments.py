"""Sales reports by department. Each item is attributed to its product's department."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadbay.datasets import PRODUCTS
from loadbay.functions.money import finite_or_null
from loadbay.operators.cleaning import (
    build_current_snapshot,
    filter_valid_keys,
    get_precedence_order,
    top_n_per_group,
    union_by_name,
)
from loadbay.operators.joins import as_of_join, join_dimension
from loadbay.scratch import truncate_lineage, materialize
from loadbay.session import task_count_for_rows

# 2 ** 14 registers give a standard error of 0.8% in at most 16 KB per sketch.
SKETCH_PRECISION = 14

# Grouping columns for each level of the sales rollup.
_ROLLUP_LEVELS = {
    "day": ("department", "date"),
    "department": ("department",),
    "total": (),
}


def with_department(items: DataFrame, products: DataFrame) -> DataFrame:
    """Add each item's `department`, which is null for an unknown product."""
    return join_dimension(
        items, products.select("product_id", "department"), "product_id"
    )


def sales_rollup(items: DataFrame, products: DataFrame) -> DataFrame:
    """Count items and distinct orders and buyers by department and day, department, and overall.

    A rollup with two distinct counts would shuffle every line nine times. Instead, lines are
    pre-aggregated to one row per entity (order or buyer), department and day. Each entity's first
    row per department and first row overall are flagged, so distinct counts are sums of flags.

    There are nearly as many groups as lines, and they take far more space in a hash table than in
    a shuffle. The lines are therefore counted eagerly to choose the number of partitions.
    """
    lines = materialize(
        with_department(items, products).select(
            "department", "date", "order_id", "user_id"
        )
    )
    num_partitions = task_count_for_rows(items.sparkSession, 2 * lines.count())
    group_keys = ("kind", "visitor", "department", "date")
    entity_ids = F.create_map(
        F.lit("order"), F.col("order_id"), F.lit("buyer"), F.col("user_id")
    )
    # Each window partition has at most one row per output row, regardless of its line count.
    entity_window = Window.partitionBy("kind", "visitor").orderBy("department", "date")
    current_dept = F.struct("department")
    previous_dept = F.lag(F.struct("department")).over(entity_window)
    has_id = F.col("visitor").isNotNull()
    daily_counts = (
        lines.select(
            "department", "date", F.explode(entity_ids).alias("kind", "visitor")
        )
        .repartition(num_partitions, *group_keys)
        .groupBy(*group_keys)
        .agg(F.count("*").alias("items"))
        .repartition(num_partitions, "kind", "visitor")
        .withColumns(
            {
                "opens": ~previous_dept.eqNullSafe(current_dept),
                "is_first": previous_dept.isNull(),
            }
        )
        .groupBy("kind", "department", "date")
        .agg(
            F.sum("items").alias("items"),
            F.count_if(has_id).alias("per_day"),
            F.count_if(has_id & F.col("opens")).alias("per_department"),
            F.count_if(has_id & F.col("is_first")).alias("per_total"),
        )
    )

    def build_level_struct(level: str, *keys: str) -> Column:
        key_columns = [
            F.when(F.lit(key in keys), F.col(key)).alias(key)
            for key in _ROLLUP_LEVELS["day"]
        ]
        distinct_count = F.col(f"per_{level}").alias("visitors")
        return F.struct(F.lit(level).alias("level"), *key_columns, distinct_count)

    def sum_for_kind(kind: str, measure: str) -> Column:
        return F.sum(F.when(F.col("kind") == kind, F.col(measure)).otherwise(0))

    levels = F.array(
        *[build_level_struct(level, *keys) for level, keys in _ROLLUP_LEVELS.items()]
    )
    # A placeholder row ensures the grand total is present even when the input is empty.
    placeholder = items.sparkSession.range(1, numPartitions=1).select(
        F.lit("total").alias("level")
    )
    return (
        union_by_name(
            [daily_counts.select("kind", "items", F.inline(levels)), placeholder]
        )
        .groupBy("level", "department", "date")
        .agg(
            sum_for_kind("order", "items").alias("item_count"),
            sum_for_kind("order", "visitors").alias("order_count"),
            sum_for_kind("buyer", "visitors").alias("buyer_count"),
        )
    )


def revenue_allocation(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Allocate revenue to departments by splitting each order's amount equally among its lines.

    Unknown products and orders without lines go to the null department, preserving total revenue.
    """
    line_counts = (
        with_department(items, products).groupBy("order_id", "department").count()
    )
    amounts = orders.select(
        "order_id", finite_or_null(F.col("total_amount")).alias("amount")
    ).dropna()
    # Each order's window partition has one row per department, regardless of its line count.
    share = F.col("count") / F.sum("count").over(Window.partitionBy("order_id"))
    return (
        amounts.join(line_counts, "order_id", "left")
        .fillna(1, "count")
        .withColumn("part", F.col("amount") * share)
        .groupBy("department")
        .agg(F.sum("part").alias("revenue"), F.count("*").alias("order_count"))
    )


def top_products(items: DataFrame, products: DataFrame, limit: int = 10) -> DataFrame:
    """Return each department's best-selling products with their share of its items sold."""
    item_counts = items.groupBy("product_id").agg(F.count("*").alias("item_count"))
    product_details = products.select(
        "department", "product_id", "product_name"
    ).dropna(subset="department")
    sales = truncate_lineage(product_details.join(item_counts, "product_id"))
    top_sellers = top_n_per_group(
        sales, ["department"], [F.desc("item_count"), F.col("product_id")], limit
    )
    totals = sales.groupBy("department").agg(F.sum("item_count").alias("total"))
    share = (F.col("item_count") / F.col("total")).alias("share")
    return top_sellers.join(totals, "department").select(
        "department", "rank", "product_id", "product_name", "item_count", share
    )


def active_buyers(items: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate daily and rolling 7-day distinct buyers per department.

    Builds one HyperLogLog sketch per department and day, then unions them over the 7-day window.
    """
    # Hash user ids first because the sketch would skip an empty id.
    sketch = F.hll_sketch_agg(F.xxhash64("user_id"), SKETCH_PRECISION)
    daily_sketches = (
        with_department(items, products)
        .dropna(subset=["user_id", "department", "date"])
        .groupBy("department", "date")
        .agg(F.count("*").alias("item_count"), sketch.alias("buyers"))
    )
    window_7d = (
        Window.partitionBy("department")
        .orderBy(F.unix_date("date"))
        .rangeBetween(-6, 0)
    )
    return daily_sketches.select(
        "department",
        "date",
        "item_count",
        F.hll_sketch_estimate("buyers").alias("buyers_1d"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers").over(window_7d)).alias(
            "buyers_7d"
        ),
    )


def department_at_order_time(items: DataFrame, product_history: DataFrame) -> DataFrame:
    """Return each item with its product's department at order time and its current department."""
    versions = filter_valid_keys(product_history, PRODUCTS)
    lines = as_of_join(
        items.select("id", "product_id", "order_timestamp"),
        versions,
        ["product_id"],
        at="order_timestamp",
        since="arrived_at",
        tie_break=F.struct(*get_precedence_order(versions)),
        match=F.struct("department"),
    )
    return with_department(
        lines, build_current_snapshot(product_history, PRODUCTS)
    ).select(
        "id",
        "product_id",
        "order_timestamp",
        F.col("match").isNotNull().alias("listed_then"),
        F.col("match.department").alias("department_then"),
        F.col("department").alias("department_now"),
    )
