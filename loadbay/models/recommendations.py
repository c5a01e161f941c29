"""Recommend products that a customer has not yet bought, using co-purchase association rules."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.operators.baskets import get_basket_items, find_frequent_pairs
from loadbay.operators.cleaning import top_n_per_group, union_by_name
from loadbay.operators.joins import join_dimension
from loadbay.operators.sequencing import scan_in_order
from loadbay.scratch import materialize
from loadbay.session import parallelism, run_concurrently, task_count_for_rows

# Pseudocount of buyers with no co-purchase, which shrinks the rule gains of rarely bought products.
SHRINKAGE = 10
# Maximum number of purchased products for a user to be scored in a single task.
MAX_OWNED_PER_TASK = 1000
_RANKS_PER_ROW = 1000


def recommend_products(
    items: DataFrame,
    cutoff: date,
    limit: int = 10,
    *,
    min_common_buyers: int = 3,
    min_gain: float = 0.1,
) -> DataFrame:
    """Return each user's top `limit` products, excluding those they bought before `cutoff`.

    A product's score is the fraction of users who bought it, plus the gains of the association
    rules from the user's purchases to that product. Products with no matching rule are ranked by
    popularity alone, so the best of them are found without a cross join of users and products.

    Rules are mined from each user's full set of purchased products. A rule needs a support of at
    least `min_common_buyers` and must raise the purchase probability by at least `min_gain`. The
    defaults gave the most hits on a held-out week.
    """
    spark = items.sparkSession
    lines = get_basket_items(
        items.filter(F.col("date") < cutoff), "user_id", "product_id"
    )
    users, popularity = run_concurrently(
        spark,
        partial(materialize, lines.groupBy("basket").agg(F.count("*").alias("owned"))),
        partial(_rank_by_popularity, lines),
    )
    user_count = users.count()
    id_mapping = popularity.select("product", "product_id")
    user_products = join_dimension(lines, users, "basket").withColumnRenamed(
        "product", "product_id"
    )
    purchases = materialize(
        join_dimension(user_products, id_mapping, "product_id").drop("product_id")
    )
    rules = _rules(purchases.drop("owned"), user_count, min_common_buyers, min_gain)

    def build_seeds(user_filter: Column) -> DataFrame:
        with_rules = join_dimension(
            purchases.filter(user_filter), rules.drop("uses"), "product"
        )
        fallbacks = _get_best_seller_candidates(
            users.filter(user_filter), popularity, limit
        )
        return union_by_name(
            [with_rules, fallbacks.select("basket", "product", "buyers")]
        )

    # Rules are shuffled to each user's task as arrays, and the task emits only the top products.
    # For skewed users (guest or wholesale accounts), explode first to spread scoring across tasks.
    is_regular_user = F.col("owned") <= MAX_OWNED_PER_TASK
    rule_match_count = rules.agg(F.sum("uses")).first()[0] or 0
    n_partitions = task_count_for_rows(
        spark, rule_match_count + 2 * purchases.count() + limit * user_count
    )
    seed_dfs = [
        build_seeds(is_regular_user).repartition(n_partitions, "basket"),
        build_seeds(~is_regular_user),
    ]
    top_products = union_by_name(
        [_rank_candidates(seeds, user_count, limit) for seeds in seed_dfs]
    )
    return join_dimension(top_products, id_mapping, "product").select(
        F.col("basket").alias("user_id"), "rank", "product_id", "score"
    )


def _rank_candidates(seeds: DataFrame, user_count: int, limit: int) -> DataFrame:
    """Score and rank each user's unpurchased products.

    Each row of `seeds` is either a best seller or a purchased product with its association rules.
    """
    products = F.concat(F.array("product"), F.coalesce("targets", F.array()))
    is_seed = F.col("pos") == 0
    rule_index = F.col("pos") - 1
    contributions = (
        seeds.select("*", F.posexplode(products).alias("pos", "target"))
        .withColumns(
            {name: F.get(name, rule_index) for name in ("target_buyers", "together")}
        )
        .select(
            "basket",
            F.col("target").alias("product"),
            F.coalesce("target_buyers", "buyers").alias("buyers"),
            (_compute_association_gain(user_count) / F.sqrt("owned")).alias("gain"),
            (is_seed & F.col("owned").isNotNull()).alias("is_owned"),
        )
    )
    score = F.max("buyers") / user_count + F.coalesce(F.sum("gain"), F.lit(0.0))
    candidates = (
        contributions.groupBy("basket", "product")
        .agg(score.alias("score"), F.bool_or("is_owned").alias("is_owned"))
        .filter(~F.col("is_owned"))
    )
    return top_n_per_group(candidates, ["basket"], [F.desc("score"), "product"], limit)


def _compute_association_gain(user_count: int) -> Column:
    """Compute the increase in the probability of buying `target`, given a purchase of `product`."""
    buyers = F.col("buyers")
    target_buyers = F.col("target_buyers")
    # Fix the operand order so both directions of a pair get the same floating-point rounding.
    expected = F.when(
        F.col("product") < F.col("target"), buyers / user_count * target_buyers
    ).otherwise(target_buyers / user_count * buyers)
    return (F.col("together") - expected) / (buyers + SHRINKAGE)


def _rules(
    purchases: DataFrame, user_count: int, min_common_buyers: int, min_gain: float
) -> DataFrame:
    """Mine association rules, returning one row per antecedent `product`.

    `targets`, `target_buyers` and `together` (co-purchase counts) are parallel arrays, because
    counts are much more compact to store than gains. `uses` is the number of (user, rule) matches
    for the product.
    """
    directions = [
        F.struct(
            F.col(f"product_{source}").alias("product"),
            F.col(f"baskets_{source}").alias("buyers"),
            F.col(f"product_{target}").alias("target"),
            F.col(f"baskets_{target}").cast("int").alias("target_buyers"),
        )
        for source, target in ("ab", "ba")
    ]
    sorted_rules = F.sort_array(
        F.collect_list(F.struct("together", "target_buyers", "target"))
    )
    return materialize(
        find_frequent_pairs(purchases, min_common_buyers)
        .select(F.col("together").cast("int"), F.inline(F.array(*directions)))
        .filter(_compute_association_gain(user_count) >= min_gain)
        .groupBy("product", "buyers")
        .agg(sorted_rules.alias("rules"))
        .select(
            "product",
            "buyers",
            F.col("rules.target").alias("targets"),
            "rules.target_buyers",
            "rules.together",
            (F.col("buyers") * F.size("rules")).alias("uses"),
        )
    )


def _rank_by_popularity(lines: DataFrame) -> DataFrame:
    """Return each `product_id` with its `buyers`, rank (`place`) and surrogate key (`product`).

    The integer keys preserve id order, so they break ties the same way and are cheaper to shuffle.
    """
    product_id = F.col("product").alias("product_id")
    products = lines.groupBy(product_id).agg(F.count("*").alias("buyers"))
    indexed = scan_in_order(products, [], ["product_id"], totals={"product": F.lit(1)})
    indexed = indexed.withColumn("product", F.col("product").cast("int"))
    order_by = [F.desc("buyers"), F.col("product")]
    return materialize(scan_in_order(indexed, [], order_by, totals={"place": F.lit(1)}))


def _get_best_seller_candidates(
    users: DataFrame, popularity: DataFrame, limit: int
) -> DataFrame:
    """Return enough best sellers per user to leave `limit` after excluding their purchases.

    Every user draws from the top 1,000 ranks, so those are broadcast. For the few users who need
    more, the remaining ranks are split into chunks of 1,000 and repartitioned across tasks.
    """
    max_rank = F.col("owned") + limit
    chunk_starts = F.sequence(F.lit(1), max_rank, F.lit(_RANKS_PER_ROW))
    chunks = users.withColumn("first", F.explode(chunk_starts))
    rank = F.explode(
        F.sequence("first", F.least(max_rank, F.col("first") + _RANKS_PER_ROW - 1))
    )
    head_ranks = chunks.filter("first = 1").select("basket", rank.alias("place"))
    tail_chunks = chunks.filter("first > 1").repartition(
        parallelism(users.sparkSession)
    )
    top_products = F.broadcast(popularity.filter(F.col("place") <= _RANKS_PER_ROW))
    tail_candidates = tail_chunks.select("basket", rank.alias("place")).join(
        popularity, "place"
    )
    return head_ranks.join(top_products, "place").unionByName(tail_candidates)
