"""Exact frequent pair and itemset mining for baskets of any size.

The input is `lines`: distinct (`basket`, `product`) rows. Expanding a basket into its pairs is
quadratic, and one guest account or wholesale order can contain most of the catalogue. To scale:

1. Products in fewer than `min_baskets` baskets are pruned, as no frequent itemset contains them.
   The rest are indexed by ascending support, so counting shuffles integers instead of ids.
2. Each product defers its `min_baskets - 1` largest oversized baskets. A frequent pair must still
   co-occur in a basket that neither product deferred, which makes it a candidate (prefix
   filtering: Chaudhuri, Ganti and Kaushik, ICDE 2006). Deferred lines are never expanded, only
   looked up for candidates, so a very large basket is still counted, at linear cost. The lookup
   adds at most as many baskets as the rarer product deferred, so pairs further below the
   threshold are pruned.
3. The remaining lines are counted in blocks of about `block_size` products, so no row or task
   ever holds an entire large basket.
4. Most pairs co-occur only once, so they are shuffled as adjacency lists and the counting task
   emits only candidates. Hot products are salted to spread their baskets across several tasks.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.operators.cleaning import top_n_per_group, union_by_name
from loadbay.operators.joins import join_dimension
from loadbay.operators.sequencing import scan_in_order
from loadbay.scratch import truncate_lineage, materialize
from loadbay.session import parallelism, task_count_for_rows

BLOCK_SIZE = 256
# Approximate limit on the baskets that a single task counts for one product.
MAX_BASKETS_PER_TASK = 20_000


class _PairResults(NamedTuple):
    """Product index pairs `a` < `b`: `frequent` pairs and per-basket co-occurrences (`meetings`)."""

    frequent: DataFrame
    meetings: DataFrame


def get_basket_items(rows: DataFrame, basket: str, product: str) -> DataFrame:
    """Materialize the distinct, non-null (`basket`, `product`) rows from the given columns."""
    lines = rows.select(F.col(basket).alias("basket"), F.col(product).alias("product"))
    return materialize(lines.dropna().distinct())


def find_frequent_pairs(
    lines: DataFrame, min_baskets: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the pairs `product_a` < `product_b` that co-occur in at least `min_baskets` baskets.

    `together` is the pair's support count; `baskets_a` and `baskets_b` are those of each product.
    """
    frequent_items, pairs = _find_pairs(lines, min_baskets, block_size)
    enriched = pairs.frequent
    for side in "ab":
        details = F.struct("product", "baskets").alias(f"of_{side}")
        enriched = join_dimension(
            enriched, frequent_items.select(F.col("member").alias(side), details), side
        )
    first = F.least("of_a", "of_b")
    second = F.greatest("of_a", "of_b")
    return enriched.select(
        first["product"].alias("product_a"),
        second["product"].alias("product_b"),
        "together",
        first["baskets"].alias("baskets_a"),
        second["baskets"].alias("baskets_b"),
    )


def find_frequent_itemsets(
    lines: DataFrame, min_baskets: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return all itemsets of two or more `products` with `basket_count` >= `min_baskets`.

    Itemsets grow by one product per iteration, starting from their rarest. A projection is a
    `prefix` with its possible extensions in a basket. Only frequent extensions are retained,
    which keeps projections short, and identical projections are merged into one with a `weight`.
    """
    frequent_items, pairs = _find_pairs(lines, min_baskets, block_size)
    frequent_pairs = materialize(pairs.frequent)
    itemsets_by_size = [
        frequent_pairs.select(F.array("a", "b").alias("members"), "together")
    ]
    projections = (
        pairs.meetings.join(frequent_pairs, ["a", "b"], "left_semi")
        .groupBy("basket", "a")
        .agg(F.sort_array(F.collect_list("b")).alias("extensions"))
        .select(F.array("a").alias("prefix"), "extensions", F.lit(1).alias("weight"))
    )
    while not (
        projections := truncate_lineage(_extend_prefixes(projections))
    ).isEmpty():
        frequent_extensions = materialize(
            projections.select(
                "prefix", F.explode("extensions").alias("last"), "weight"
            )
            .groupBy("prefix", "last")
            .agg(F.sum("weight").alias("together"))
            .filter(F.col("together") >= min_baskets)
            .groupBy("prefix")
            .agg(F.collect_list(F.struct("last", "together")).alias("endings"))
        )
        itemsets_by_size.append(
            frequent_extensions.select("prefix", F.inline("endings")).select(
                F.array_append("prefix", F.col("last")).alias("members"), "together"
            )
        )
        projections = projections.join(frequent_extensions, "prefix").withColumn(
            "extensions", F.array_intersect("extensions", "endings.last")
        )
    exploded_itemsets = union_by_name(itemsets_by_size).withColumn(
        "member", F.explode("members")
    )
    return (
        join_dimension(exploded_itemsets, frequent_items, "member")
        .groupBy("members", F.col("together").alias("basket_count"))
        .agg(F.sort_array(F.collect_list("product")).alias("products"))
        .select("products", "basket_count")
    )


def _extend_prefixes(projections: DataFrame) -> DataFrame:
    """Append each extension to the prefix in turn, keeping the extensions after it."""
    return (
        projections.select("prefix", "extensions", "weight", F.posexplode("extensions"))
        .filter(F.col("pos") + 1 < F.size("extensions"))
        .groupBy(
            F.array_append("prefix", F.col("col")).alias("prefix"),
            F.slice("extensions", F.col("pos") + 2, F.size("extensions")).alias(
                "extensions"
            ),
        )
        .agg(F.sum("weight").alias("weight"))
    )


def _find_pairs(
    lines: DataFrame, min_baskets: int, block_size: int
) -> tuple[DataFrame, _PairResults]:
    """Return frequent products with their support (`baskets`) and index (`member`), and pairs."""
    basket_sizes = materialize(lines.groupBy("basket").agg(F.count("*").alias("size")))
    oversized = materialize(basket_sizes.filter(F.col("size") > block_size))
    deferrals = F.least(F.count("size"), F.lit(max(min_baskets - 1, 0)))
    support_counts = (
        lines.join(oversized, "basket", "left")
        .groupBy("product")
        .agg(F.count("*").alias("baskets"), deferrals.alias("deferrals"))
        .filter(F.col("baskets") >= min_baskets)
    )
    indexed = scan_in_order(
        support_counts, [], ["baskets", "product"], totals={"member": F.lit(1)}
    )
    frequent_items = materialize(
        indexed.withColumn("member", F.col("member").cast("int"))
    )
    num_salts = F.ceil(F.col("baskets") / MAX_BASKETS_PER_TASK).alias("shares")
    basket_items = join_dimension(lines, frequent_items, "product", "inner").select(
        "basket", "member", "deferrals", num_salts
    )
    pair_estimate = basket_sizes.agg(
        F.sum(F.col("size") * F.least("size", F.lit(block_size)) / 2)
    )
    spark = lines.sparkSession
    num_partitions = max(
        parallelism(spark), task_count_for_rows(spark, pair_estimate.first()[0] or 0)
    )
    return frequent_items, _count_pairs(
        basket_items, oversized, min_baskets, block_size, num_partitions
    )


def _count_pairs(
    basket_items: DataFrame,
    oversized: DataFrame,
    min_baskets: int,
    block_size: int,
    num_partitions: int,
) -> _PairResults:
    if oversized.isEmpty():
        adjacency = _pair_within_blocks(
            _group_into_blocks(basket_items, num_partitions, "basket")
        )
        return _PairResults(
            _find_candidate_pairs(adjacency, min_baskets, num_partitions).drop(
                "deferrals"
            ),
            _explode_cooccurrences(adjacency),
        )

    oversized_items = truncate_lineage(basket_items.join(oversized, "basket"))
    deferred = top_n_per_group(
        oversized_items, ["member"], [F.desc("size"), F.col("basket")], min_baskets - 1
    )
    large_blocks = _group_into_blocks(
        oversized_items.join(deferred, ["basket", "member"], "left_anti")
        .withColumn("blocks", F.ceil(F.col("size") / block_size))
        .withColumn("block", F.pmod(F.xxhash64("member"), F.col("blocks"))),
        num_partitions,
        *("basket", "blocks", "block"),
    )
    small_blocks = _group_into_blocks(
        basket_items.join(oversized, "basket", "left_anti"), num_partitions, "basket"
    )
    adjacency = _pair_within_blocks(
        union_by_name([small_blocks, large_blocks])
    ).unionByName(_pair_across_blocks(large_blocks))
    candidates = truncate_lineage(
        _find_candidate_pairs(adjacency, min_baskets, num_partitions)
    )
    final_counts = candidates.filter("deferrals = 0")
    partial_counts = candidates.filter("deferrals > 0")
    deferred_cooccurrences = _find_deferred_cooccurrences(
        partial_counts, deferred, oversized_items
    )
    totals = (
        union_by_name(
            [partial_counts, deferred_cooccurrences.withColumn("together", F.lit(1))]
        )
        .groupBy("a", "b")
        .agg(F.sum("together").alias("together"))
    )
    return _PairResults(
        totals.filter(F.col("together") >= min_baskets).unionByName(
            final_counts.drop("deferrals")
        ),
        _explode_cooccurrences(adjacency).unionByName(deferred_cooccurrences),
    )


def _find_candidate_pairs(
    adjacency: DataFrame, min_baskets: int, num_partitions: int
) -> DataFrame:
    """Return the pairs whose count plus the baskets deferred by `a` reaches `min_baskets`."""
    may_be_frequent = F.col("together") + F.col("deferrals") >= min_baskets
    # Salt (`share`) 0 covers all of a product's baskets. Other salts yield only partial counts.
    hash_bucket = F.pmod(F.xxhash64("basket"), F.col("shares")) + 1
    salt = F.when(F.col("shares") > 1, hash_bucket).otherwise(0).alias("share")
    return (
        adjacency.select("a", salt, "deferrals", "partners")
        .repartition(num_partitions, "a", "share")
        .withColumn("b", F.explode("partners"))
        .groupBy("a", "share", "deferrals", "b")
        .agg(F.count("*").alias("together"))
        .filter(may_be_frequent | (F.col("share") > 0))
        .groupBy("a", "b", "deferrals")
        .agg(F.sum("together").alias("together"))
        .filter(may_be_frequent)
    )


def _explode_cooccurrences(adjacency: DataFrame) -> DataFrame:
    return adjacency.select("basket", "a", F.explode("partners").alias("b"))


def _group_into_blocks(
    basket_items: DataFrame, num_partitions: int, *keys: str
) -> DataFrame:
    # Set the partition count explicitly: blocks are small relative to the work they generate.
    entries = F.sort_array(F.collect_list(F.struct("member", "deferrals", "shares")))
    return (
        basket_items.repartition(num_partitions, *keys)
        .groupBy(*keys)
        .agg(entries.alias("entries"))
    )


def _build_adjacency_lists(entries: DataFrame, neighbours: Column) -> DataFrame:
    """Return each block `entry` as `a`, with higher-indexed co-occurring products as `partners`."""
    adjacency = entries.select("basket", "entry.*", neighbours.alias("partners"))
    return adjacency.withColumnRenamed("member", "a")


def _pair_within_blocks(blocks: DataFrame) -> DataFrame:
    entries = blocks.withColumn("members", F.col("entries.member")).select(
        "basket", "members", F.posexplode("entries").alias("pos", "entry")
    )
    return _build_adjacency_lists(
        entries, F.slice("members", F.col("pos") + 2, F.size("members"))
    )


def _pair_across_blocks(blocks: DataFrame) -> DataFrame:
    """Build adjacency lists across a basket's blocks. Each pair of blocks has its own join key."""
    block = F.col("block")
    other_block = F.col("other")
    replicated = (
        blocks.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .filter(block != other_block)
        .withColumn("tile", F.sort_array(F.array(block, other_block)))
        .repartition(parallelism(blocks.sparkSession), "basket", "tile")
    )
    left = replicated.select("basket", "tile", "block", "entries")
    right = replicated.select(
        "basket",
        "tile",
        block.alias("far_block"),
        F.col("entries.member").alias("members"),
    )
    entries = (
        left.join(right, ["basket", "tile"])
        .filter(block != F.col("far_block"))
        .select("basket", "members", F.explode("entries").alias("entry"))
    )
    return _build_adjacency_lists(
        entries, F.filter("members", lambda member: member > F.col("entry.member"))
    )


def _find_deferred_cooccurrences(
    candidates: DataFrame, deferred: DataFrame, oversized_items: DataFrame
) -> DataFrame:
    """Return the baskets deferred by one product of a candidate pair that contain the other."""
    directions = [
        F.struct(F.col(src).alias("member"), F.col(dst).alias("partner"))
        for src, dst in ("ab", "ba")
    ]
    probes = candidates.select("a", "b", F.inline(F.array(*directions)))
    basket_items = oversized_items.select("basket", F.col("member").alias("partner"))
    return (
        join_dimension(probes, deferred.select("basket", "member"), "member", "inner")
        .join(basket_items, ["basket", "partner"], "left_semi")
        .select("basket", "a", "b")
        .distinct()
    )
