"""Tests that shards are size-balanced key ranges with contiguous slot numbers."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from loadbay.llm.sharding import shard_by_bytes, write_shards
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, random_text
from tests.support.compare import assert_same_rows, get_physical_plan


def shard_bytes(sharded_rows) -> Counter:
    sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in sharded_rows:
        sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


def test_large_duplicate_group_is_split_to_meet_tolerance(spark):
    rows = [
        (n, random_text(n if n % 3 else -1, 5 + n % 3 * (n % 11))) for n in range(6000)
    ]
    sharded_df = shard_by_bytes(
        make_corpus(spark, rows), 5, tolerance=0.005, task_bytes=20_000
    )
    sizes = shard_bytes(sharded_df.collect())
    assert sorted(sizes) == list(range(5))
    assert all(abs(5 * size / sizes.total() - 1) <= 0.005 for size in sizes.values())


@pytest.mark.parametrize("shards", [1, 40])
def test_preserves_columns_of_edge_case_rows(spark, shards):
    docs = make_corpus(spark, EDGE_CASE_ROWS)
    sharded_df = shard_by_bytes(docs, shards)
    sharded_rows = sharded_df.collect()
    sizes = shard_bytes(sharded_rows)

    assert_same_rows(*(df.drop("size", "shard", "slot") for df in (sharded_df, docs)))
    assert all(row.size == len((row.text or "").encode()) + 16 for row in sharded_rows)
    assert set(sizes) <= set(range(shards))
    assert max(sizes.values()) <= sizes.total() / shards + max(
        row.size for row in sharded_rows
    )


def test_shards_follow_sort_key_with_single_shuffle(spark, tmp_path):
    docs = spark.range(-300, 300).select(
        F.col("id").alias("doc_id"), F.lit("same").alias("text")
    )
    assert get_physical_plan(shard_by_bytes(docs, 3)).count("Exchange") == 1

    write_shards(
        docs, str(tmp_path / "shards"), 3, order_by=-F.col("doc_id"), tolerance=0
    )
    written_df = spark.read.parquet(str(tmp_path / "shards")).select(
        "doc_id", "shard", "slot"
    )
    assert_same_rows(
        written_df, [(299 - rank, *divmod(rank, 200)) for rank in range(600)]
    )


def test_empty_corpus(spark):
    assert shard_by_bytes(make_corpus(spark, []), 4).isEmpty()
