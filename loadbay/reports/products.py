"""Product sales and market basket analysis reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.operators.baskets import (
    get_basket_items,
    find_frequent_pairs,
    find_frequent_itemsets,
)
from loadbay.operators.components import connected_components
from loadbay.operators.joins import join_dimension


def reorder_rates(items: DataFrame) -> DataFrame:
    """Return item count, buyer count, reorder rate and mean cart position per product."""
    reordered = F.col("reordered")
    return (
        items.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count("*").alias("item_count"),
            F.count_distinct("user_id").alias("buyer_count"),
            F.avg(F.when(reordered.isin(0, 1), reordered)).alias("reorder_rate"),
            F.avg("add_to_cart_order").alias("mean_cart_position"),
        )
    )


def best_sellers(
    items: DataFrame, min_share: float = 0.0015, sketch_size: int = 10_000
) -> DataFrame:
    """Return the products estimated to account for at least `min_share` of all order items.

    A frequent-items sketch tracks `sketch_size` products in fixed memory, regardless of product
    cardinality. Its count error is at most 3.5 / `sketch_size` of the total item count.
    """
    top_k = F.call_function(
        "approx_top_k", F.col("product_id"), F.lit(sketch_size), F.lit(sketch_size)
    )
    return (
        items.filter(F.col("product_id").isNotNull())
        .agg(top_k.alias("top"), F.count("*").alias("total_items"))
        .select(F.inline("top").alias("product_id", "estimated_items"), "total_items")
        .filter(F.col("estimated_items") >= min_share * F.col("total_items"))
    )


def pair_affinity(items: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Return confidence and lift for product pairs found in at least `min_baskets` orders."""
    basket_items = get_basket_items(items, "order_id", "product_id")
    total_baskets = basket_items.agg(F.count_distinct("basket")).scalar()
    confidence_ab = F.col("together") / F.col("baskets_a")
    return find_frequent_pairs(basket_items, min_baskets).select(
        "product_a",
        "product_b",
        "together",
        confidence_ab.alias("confidence_ab"),
        (F.col("together") / F.col("baskets_b")).alias("confidence_ba"),
        (confidence_ab * total_baskets / F.col("baskets_b")).alias("lift"),
    )


def bundles(items: DataFrame, min_baskets: int = 10) -> DataFrame:
    """Return all itemsets of two or more products found in at least `min_baskets` orders."""
    itemsets = find_frequent_itemsets(
        get_basket_items(items, "order_id", "product_id"), min_baskets
    )
    return itemsets.select(
        "products", F.size("products").alias("set_size"), "basket_count"
    )


def copurchase_groups(
    items: DataFrame, min_baskets: int = 5, min_jaccard: float = 0.1
) -> DataFrame:
    """Group products into connected components, each identified by its smallest product ID.

    Two products share an edge if at least `min_baskets` orders contain both, and the Jaccard
    similarity of their order sets is at least `min_jaccard`.
    """
    basket_items = get_basket_items(items, "order_id", "product_id")
    union_size = F.col("baskets_a") + F.col("baskets_b") - F.col("together")
    edges = find_frequent_pairs(basket_items, min_baskets).filter(
        F.col("together") / union_size >= min_jaccard
    )
    components = connected_components(edges, "product_a", "product_b").toDF(
        "product_id", "group_id"
    )
    group_sizes = components.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    product_groups = (
        basket_items.select(F.col("product").alias("product_id"))
        .distinct()
        .join(components, "product_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "product_id"))
    )
    return join_dimension(product_groups, group_sizes, "group_id").fillna(
        1, "group_size"
    )
