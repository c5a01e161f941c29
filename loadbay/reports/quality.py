"""Data quality reports on what loads drop or fail to catch, since they only validate keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.datasets import ORDERS, Dataset
from loadbay.functions.money import sum_revenue
from loadbay.functions.parsing import parse_as
from loadbay.functions.times import to_utc_date
from loadbay.operators.cleaning import filter_valid_keys, union_by_name
from loadbay.operators.history import build_row_versions
from loadbay.operators.joins import join_dimension


def key_conflicts(history: DataFrame, dataset: Dataset) -> DataFrame:
    """Find keys repeated within a file with different values, where deduplication loses data."""
    variants = (
        filter_valid_keys(history, dataset)
        .groupBy("file_id", *dataset.columns)
        .agg(F.count("*").alias("copies"), F.min("row_no").alias("row_no"))
    )
    return (
        variants.groupBy("file_id", F.col(dataset.key).alias("record_key"))
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("variants"),
            F.min("row_no").alias("kept_row_no"),
        )
        .filter(F.col("variants") > 1)
    )


def conversion_losses(history: DataFrame, dataset: Dataset) -> DataFrame:
    """Return raw values that parse to null, with their counts and first arrival time."""

    def detect_parse_failure(name: str) -> Column:
        raw_value = F.col(name)
        parse_failed = (
            raw_value.isNotNull()
            & parse_as(raw_value, dataset.schema[name].dataType).isNull()
        )
        return F.when(
            parse_failed,
            F.struct(F.lit(name).alias("column_name"), raw_value.alias("raw_value")),
        )

    parse_failures = F.inline(
        F.array(*[detect_parse_failure(name) for name in dataset.converted_late])
    )
    return (
        history.select("file_id", "arrived_at", parse_failures)
        .filter(F.col("column_name").isNotNull())
        .groupBy("column_name", "raw_value")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("file_id").alias("file_count"),
            F.min("arrived_at").alias("first_arrived_at"),
        )
    )


def orphan_items(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Find items whose order or product foreign key is unmatched (`unknown`) or null (`no_id`)."""
    checked_items = items.select("id", "order_id", "product_id")
    for dimension, join_key, status_column in (
        (products, "product_id", "product_status"),
        (orders, "order_id", "order_status"),
    ):
        unmatched_status = F.when(F.col(join_key).isNull(), "no_id").otherwise(
            "unknown"
        )
        checked_items = join_dimension(
            checked_items,
            dimension.select(join_key, F.lit("found").alias(status_column)),
            join_key,
        )
        checked_items = checked_items.withColumn(
            status_column, F.coalesce(status_column, unmatched_status)
        )
    is_orphan = (F.col("order_status") != "found") | (
        F.col("product_status") != "found"
    )
    return checked_items.filter(is_orphan).select(
        "id", "order_id", "product_id", "order_status", "product_status"
    )


def reconcile_orders_and_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Report user and date mismatches and cart completeness for each order ID in either table."""
    order_headers = orders.select(
        "order_id", F.struct("user_id", "date").alias("order")
    )
    # Encode cart positions as a bitmap of 64-bit words, so a typical order's items aggregate to one
    # row before the join, while a very large order's words still spread across many tasks.
    position = F.when(F.col("add_to_cart_order") >= 1, F.col("add_to_cart_order"))
    position_bit = F.call_function("shiftleft", F.lit(1).cast("long"), position % 64)
    bitmap_words = (
        items.filter(F.col("order_id").isNotNull())
        .groupBy(
            "order_id", "user_id", "date", F.shiftright(position, 6).alias("word_no")
        )
        .agg(
            F.count("*").alias("items"),
            F.bit_or(position_bit).alias("bits"),
            F.max(position).alias("last_position"),
        )
    )

    def count_items_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("items")).otherwise(0))

    count_exprs = {
        "item_count": count_items_where(F.col("items").isNotNull()),
        "user_mismatches": count_items_where(
            F.col("user_id") != F.col("order.user_id")
        ),
        "date_mismatches": count_items_where(F.col("date") != F.col("order.date")),
    }
    # Positions are exactly 1..n when their distinct count and maximum both equal the item count.
    item_count = F.sum("item_count")
    is_complete = (F.sum("positions") == item_count) & (
        F.max("last_position") == item_count
    )
    return (
        union_by_name(
            [join_dimension(bitmap_words, order_headers, "order_id"), order_headers]
        )
        .groupBy("order_id", "word_no")
        .agg(
            F.count("order").alias("heads"),
            *[expr.alias(name) for name, expr in count_exprs.items()],
            F.bit_count(F.bit_or("bits")).alias("positions"),
            F.max("last_position").alias("last_position"),
        )
        .groupBy("order_id")
        .agg(
            (F.sum("heads") > 0).alias("has_order"),
            *[F.sum(name).alias(name) for name in count_exprs],
            is_complete.eqNullSafe(True).alias("cart_complete"),
        )
    )


def lookalike_keys(history: DataFrame, dataset: Dataset) -> DataFrame:
    """Find keys that differ only in surrounding spaces, case, leading zeros or a trailing `.0`.

    Spreadsheets make these changes automatically. Merges match keys exactly, so a correction with
    a differently formatted key inserts a second row instead of updating the first.
    """
    normalized_key = F.regexp_replace(
        F.lower(F.trim("record_key")), r"\A0*(\d+?)(?:\.0+)?\z", "$1"
    )
    keys = (
        filter_valid_keys(history, dataset)
        .select(F.col(dataset.key).alias("record_key"))
        .distinct()
    )
    keys = keys.withColumn("plain_key", normalized_key)
    variant_counts = keys.groupBy("plain_key").agg(F.count("*").alias("spellings"))
    return join_dimension(
        keys, variant_counts.filter(F.col("spellings") > 1), "plain_key", "inner"
    )


def misdated_orders(orders: DataFrame) -> DataFrame:
    """Summarize orders whose `date` differs from the UTC day they were placed (`order_day`).

    The table is partitioned by the source-provided date, so a query on the order day misses them.
    """
    return (
        orders.groupBy("date", to_utc_date(F.col("order_timestamp")).alias("order_day"))
        .agg(
            F.count("*").alias("order_count"),
            sum_revenue(F.col("total_amount")).alias("revenue"),
        )
        .filter(
            F.col("order_day").isNotNull()
            & ~F.col("date").eqNullSafe(F.col("order_day"))
        )
    )


def mislabelled_products(products: DataFrame) -> DataFrame:
    """Find products whose department name is not the most common one for their department ID.

    Reports group by name, so these products are counted under a separate department.
    """
    most_common_names = (
        products.dropna(subset="department")
        .groupBy("department_id", "department")
        .count()
        .groupBy("department_id")
        .agg(
            F.min(F.struct(-F.col("count"), "department"))["department"].alias(
                "usual_department"
            )
        )
    )
    product_departments = products.select("product_id", "department_id", "department")
    is_mismatch = ~F.col("department").eqNullSafe(F.col("usual_department"))
    return join_dimension(
        product_departments, most_common_names, "department_id", "inner"
    ).filter(is_mismatch)


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's row, null and distinct counts and the frequency of its top value.

    Uses one grouping set per column to count all values in a single pass without casting them.
    """
    column_name = F.coalesce(
        *[F.when(F.grouping(column) == 0, column) for column in columns]
    )
    value_counts = df.groupingSets([[column] for column in columns], *columns).agg(
        column_name.alias("column_name"), F.count("*").alias("rows")
    )
    is_null = ~F.array_contains(
        F.array(*[F.col(column).isNotNull() for column in columns]), True
    )
    # Add a zero-count row per column so that every column appears even when the table is empty.
    zero_counts = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(columns))), F.lit(0), F.lit(True)
    )
    non_null_frequency = F.when(~F.col("is_null"), F.col("rows"))
    return (
        value_counts.select("column_name", "rows", is_null.alias("is_null"))
        .union(zero_counts)
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(F.when(F.col("is_null"), F.col("rows"))).alias("null_count"),
            F.count(non_null_frequency).alias("distinct_count"),
            F.max(non_null_frequency.otherwise(0)).alias("top_count"),
        )
    )


def stale_overwrites(order_history: DataFrame) -> DataFrame:
    """Find merges that overwrote an order with an older timestamp or replaced values with null."""
    previous = F.col("previous")
    nulled_flags = [
        previous[name].isNotNull() & F.col(name).isNull()
        for name in ORDERS.value_columns
    ]
    has_older_timestamp = (
        F.col("order_timestamp") < previous["order_timestamp"]
    ).eqNullSafe(True)
    return (
        build_row_versions(order_history, ORDERS)
        .select(
            "order_id",
            "file_id",
            previous["file_id"].alias("previous_file_id"),
            has_older_timestamp.alias("older_timestamp"),
            sum(flag.cast("int") for flag in nulled_flags).alias("erased_count"),
        )
        .filter(F.col("older_timestamp") | (F.col("erased_count") > 0))
    )
