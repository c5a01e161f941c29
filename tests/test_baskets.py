"""Test frequent pairs, frequent itemsets and connected components against brute-force results."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from loadbay.operators.baskets import (
    get_basket_items,
    find_frequent_pairs,
    find_frequent_itemsets,
)
from loadbay.operators.components import connected_components
from tests.support.compare import assert_same_rows
from tests.support.rows import create_jvm_df

PRODUCT_IDS = sorted(["", " 7", "007", "7", "é", *"abcdefg"])


def generate_random_baskets() -> list[set[str]]:
    rng = random.Random(3)
    return [
        set(rng.sample(PRODUCT_IDS, size))
        for size in [1, 2, 3, 3, 4] * 5 + [7, 8, 9, 11, 12]
    ]


def create_basket_lines_df(spark, baskets):
    rows = [
        (str(basket_id), product)
        for basket_id, basket in enumerate(baskets)
        for product in basket
    ]
    rows += [*rows[:9], (None, "a"), (None, "b"), ("0", None)]
    return get_basket_items(create_jvm_df(spark, rows, "o string, p string"), "o", "p")


def holding(baskets, *products) -> int:
    return sum(basket >= set(products) for basket in baskets)


@pytest.mark.parametrize(
    ("min_baskets", "block_size"), [(5, 256), (5, 8), (3, 3), (1, 3)]
)
def test_frequent_pairs(spark, min_baskets, block_size):
    baskets = generate_random_baskets()
    expected = [
        (a, b, holding(baskets, a, b), holding(baskets, a), holding(baskets, b))
        for a, b in combinations(PRODUCT_IDS, 2)
        if holding(baskets, a, b) >= min_baskets
    ]
    assert_same_rows(
        find_frequent_pairs(
            create_basket_lines_df(spark, baskets), min_baskets, block_size
        ),
        expected,
    )


@pytest.mark.parametrize("block_size", [256, 4])
def test_frequent_itemsets(spark, block_size):
    baskets = generate_random_baskets()
    expected = [
        (list(itemset), holding(baskets, *itemset))
        for size in range(2, len(PRODUCT_IDS) + 1)
        for itemset in combinations(PRODUCT_IDS, size)
        if holding(baskets, *itemset) >= 4
    ]
    assert max(len(itemset) for itemset, _ in expected) > 4
    assert_same_rows(
        find_frequent_itemsets(create_basket_lines_df(spark, baskets), 4, block_size),
        expected,
    )


def test_large_basket_is_counted_without_pair_explosion(spark):
    """Exploding the basket that contains every product would generate 800 million pairs."""
    products_df = spark.range(40_000).withColumnRenamed("id", "p")
    duplicated_df = products_df.withColumn("copy", F.explode(F.lit(["a", "b"])))
    items_df = duplicated_df.select(
        F.concat("copy", F.floor(F.col("p") / 2)).alias("o"), "p"
    ).union(products_df.select(F.lit("everything"), "p"))
    pairs_df = find_frequent_pairs(get_basket_items(items_df, "o", "p"), 3)
    assert_same_rows(pairs_df, [(p, p + 1, 3, 3, 3) for p in range(0, 40_000, 2)])


def test_connected_components_handles_paths_of_any_length(spark):
    nodes = random.Random(4).sample(range(400), 400)
    chain = nodes[:200]
    star = nodes[200:390]
    ring = nodes[390:]
    edges = [*zip(chain, chain[1:]), *zip(ring, ring[1:] + ring)]
    edges += [(star[0], leaf) for leaf in star]
    expected = [
        (node, min(comp))
        for comp in (chain, star, ring)
        for node in comp
        if node != min(comp)
    ]
    assert_same_rows(
        connected_components(create_jvm_df(spark, edges, "a int, b int"), "a", "b"),
        expected,
    )
