"""Test that skew handling returns correct results and spreads hot keys across partitions."""

import random

import pytest
from pyspark.sql import functions as F

from loadbay.operators.joins import as_of_join, join_dimension
from loadbay.operators.sequencing import scan_in_order
from loadbay.session import session_settings
from tests.support.compare import assert_same_rows, get_physical_plan
from tests.support.rows import create_jvm_df

# Lower Spark's thresholds so a few thousand rows trigger the same skew handling as billions.
SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}
SKEWED_KEYS = ["hot"] * 9 + [None, None, "", "a", "z"]


@pytest.fixture(autouse=True)
def miniature_cluster(spark):
    with session_settings(spark, SKEW_JOIN_CONF):
        yield


@pytest.mark.parametrize(
    ("keys", "max_group_rows"), [(["k"], 10_000), (["k"], 10), ([], 10)]
)
def test_running_totals_and_previous_values(spark, keys, max_group_rows):
    rng = random.Random(1)
    rows = [
        (rng.choice(SKEWED_KEYS), ts, ts if rng.random() < 0.01 else None)
        for ts in range(2000)
    ]
    expected, state = [], {}
    for key, ts, sparse_value in rows:
        group_key = key if keys else None
        total, last_value = state.get(group_key, (0, None))
        expected.append((key, ts, sparse_value, total + ts, last_value))
        state[group_key] = (
            total + ts,
            last_value if sparse_value is None else sparse_value,
        )

    result_df = scan_in_order(
        create_jvm_df(
            spark, rng.sample(rows, len(rows)), "k string, at long, rare long"
        ),
        keys,
        ["at"],
        totals={"total": F.col("at")},
        previous={"last": F.col("rare")},
        max_group_rows=max_group_rows,
    )

    assert_same_rows(result_df, expected)
    key_partitions = result_df.select("k", F.spark_partition_id()).collect()
    assert (
        len({partition_id for key, partition_id in key_partitions if key == "hot"}) > 1
    ) == (max_group_rows == 10)


@pytest.mark.parametrize(
    "limits",
    [{}, {"max_listed": 1}, {"max_listed": 1, "max_group_rows": 10}],
    ids=["lists", "timeline", "sliced timeline"],
)
def test_as_of_join(spark, limits):
    rng = random.Random(2)
    timestamps = [None, *range(20)]
    left_rows = [
        (n, rng.choice([*SKEWED_KEYS, "unknown"]), rng.choice(timestamps))
        for n in range(800)
    ]
    versions = [
        (n, rng.choice(SKEWED_KEYS), rng.choice(timestamps), rng.choice([None, n]))
        for n in range(60)
    ]

    def find_expected_match(key, ts):
        candidates = [
            (valid_from, n, value)
            for n, version_key, valid_from, value in versions
            if None not in (key, ts, valid_from)
            and version_key == key
            and valid_from <= ts
        ]
        return {"value": max(candidates)[2]} if candidates else None

    joined_df = as_of_join(
        create_jvm_df(spark, left_rows, "n int, k string, at int"),
        create_jvm_df(spark, versions, "n int, k string, since int, value int"),
        ["k"],
        at="at",
        since="since",
        tie_break=F.col("n"),
        match=F.struct("value"),
        **limits,
    )
    assert_same_rows(
        joined_df,
        [(n, key, ts, find_expected_match(key, ts)) for n, key, ts in left_rows],
    )


@pytest.mark.parametrize("hot_key", ["7", None])
def test_chained_dimension_joins_each_split_skewed_partitions(spark, hot_key):
    join_key = F.when(F.col("id") % 3 == 0, hot_key).otherwise(
        (F.col("id") % 1000).cast("string")
    )
    facts_df = spark.range(30_000, numPartitions=8).withColumn("k", join_key)
    joined_df = join_dimension(facts_df, facts_df.groupBy("k").count(), "k")
    joined_df = join_dimension(joined_df, facts_df.groupBy("k").max("id"), "k")
    assert len(joined_df.collect()) == 30_000
    assert get_physical_plan(joined_df).count("skew=true") == 2
