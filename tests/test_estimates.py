"""Test sketch error bounds and model quality on the holdout week."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from loadbay.datasets import ORDER_ITEMS, PRODUCTS
from loadbay.models.demand import forecast_demand
from loadbay.models.recommendations import recommend_products
from loadbay.models.reorders import predict_reorders
from loadbay.models.segments import segment_customers
from loadbay.queries import analytics, learning
from loadbay.queries.definitions import with_shared_views
from loadbay.sources.extracts import read_current
from tests.support.compare import assert_same_rows
from tests.support.rows import april_date, create_jvm_df

CUTOFF = learning.CUTOFF
TEST_WEEK = [CUTOFF + timedelta(days=days) for days in range(7)]


@pytest.fixture
def ask(duck):
    return lambda query: duck.sql(with_shared_views(query)).fetchall()


@pytest.fixture
def purchases(ask) -> tuple[set, set]:
    """Return the (user, product) pairs from before the cutoff and from the holdout week."""
    rows = drop_rows_with_nulls(
        ask("SELECT user_id, product_id, date FROM current_items")
    )
    train_pairs = {row[:2] for row in rows if row[2] < CUTOFF}
    return train_pairs, {row[:2] for row in rows if row[2] in TEST_WEEK}


def drop_rows_with_nulls(rows: list[tuple]) -> list[tuple]:
    return [row for row in rows if None not in row]


def test_approx_active_buyers(spark, data_dir, ask):
    buyers = defaultdict(list)
    for row in drop_rows_with_nulls(
        ask("SELECT department, date, user_id FROM department_items")
    ):
        buyers[row[:2]].append(row[2])

    result = analytics.approx_active_buyers(spark, data_dir).collect()

    assert_same_rows(
        [row[:3] for row in result],
        [(*key, len(user_ids)) for key, user_ids in buyers.items()],
    )
    for department, day, _, *estimates in result:
        for estimate, window_days in zip(estimates, (1, 7)):
            daily_buyers = [
                buyers.get((department, day - timedelta(lag)), [])
                for lag in range(window_days)
            ]
            exact_count = len(set().union(*daily_buyers))
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_approx_order_value_percentiles(spark, data_dir, ask):
    from_clause = "FROM order_amounts WHERE amount NOTNULL GROUP BY date"
    amounts = dict(ask(f"SELECT date, list(amount ORDER BY amount) {from_clause}"))
    result = analytics.approx_order_value_percentiles(spark, data_dir).collect()

    assert_same_rows(
        [row[:2] for row in result],
        [(day, len(values)) for day, values in amounts.items()],
    )
    for day, count, *estimates in result:
        assert estimates == sorted(estimates)
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99)):
            min_rank = bisect_left(amounts[day], estimate) + 1
            max_rank = bisect_right(amounts[day], estimate)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_approx_best_sellers(spark, data_dir, ask):
    counts = Counter(
        key
        for (key,) in drop_rows_with_nulls(ask("SELECT product_id FROM current_items"))
    )
    total = sum(counts.values())
    result = analytics.approx_best_sellers(spark, data_dir).collect()

    heavy_hitters = {key for key, count in counts.items() if count >= 0.002 * total}
    assert {row.product_id for row in result} >= heavy_hitters
    for product, estimate, total_items in result:
        assert total_items == total and counts[product] >= 0.001 * total
        assert abs(estimate - counts[product]) <= 0.0005 * total


def test_reorder_predictions_meet_auc_threshold(spark, data_dir, purchases):
    train_pairs, holdout_pairs = purchases
    result = pd.DataFrame(
        learning.predict_reorders(spark, data_dir).toArrow().to_pydict()
    )

    labels = result[["user_id", "product_id", "bought_again"]].itertuples(index=False)
    assert_same_rows(labels, [(*pair, pair in holdout_pairs) for pair in train_pairs])
    assert result.probability.between(0, 1).all()
    if len(result) >= 5000:
        ranks = result.probability.rank()[result.bought_again]
        roc_auc = (ranks.mean() - (len(ranks) + 1) / 2) / (len(result) - len(ranks))
        assert roc_auc >= 0.70


def test_recommendations_outperform_popularity_baseline(spark, data_dir, purchases):
    train_pairs, holdout_pairs = purchases
    buyer_counts = Counter(product for _, product in train_pairs)
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    recommendations = defaultdict(list)
    for row in sorted(learning.recommend_products(spark, data_dir).collect()):
        recommendations[row.user_id].append(row)

    users = {user for user, _ in train_pairs}
    hits = 0
    baseline_hits = 0
    assert set(recommendations) <= users
    for user in users:
        candidates = [
            product
            for product in popular_products
            if (user, product) not in train_pairs
        ]
        products = {row.product_id for row in recommendations[user]}
        scores = [row.score for row in recommendations[user]]
        assert [row.rank for row in recommendations[user]] == list(
            range(1, len(candidates[:10]) + 1)
        )
        assert len(products) == len(scores) and products <= set(candidates)
        assert all(map(math.isfinite, scores)) and scores == sorted(
            scores, reverse=True
        )
        hits += sum((user, product) in holdout_pairs for product in products)
        baseline_hits += sum(
            (user, product) in holdout_pairs for product in candidates[:10]
        )
    if len(users) >= 500:
        assert hits > 1.5 * baseline_hits


def test_segments_have_low_within_cluster_variance(spark, data_dir, ask):
    result = learning.segment_customers(spark, data_dir).collect()

    from_clause = (
        "FROM order_amounts WHERE user_id NOTNULL AND amount > 0 GROUP BY user_id"
    )
    user_stats = ask(f"SELECT user_id, count(*), avg(amount) {from_clause}")
    assert_same_rows([row[:3] for row in result], user_stats)
    assert {row.segment for row in result} <= {0, 1, 2, 3}
    if len({row[1:3] for row in result}) >= 50:
        features = np.log([row[1:3] for row in result])
        segments = np.array([row.segment for row in result])
        features = (features - features.mean(axis=0)) / features.std(axis=0)
        centroids = np.array(
            [features[segments == segment].mean(axis=0) for segment in range(4)]
        )
        distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
        assert (distances.argmin(axis=1) == segments).mean() >= 0.95
        assert ((features - centroids[segments]) ** 2).sum() <= 0.4 * (
            features**2
        ).sum()


def test_demand_forecast_error_is_within_tolerance(spark, data_dir, ask):
    sales = Counter(
        drop_rows_with_nulls(ask("SELECT department, date FROM department_items"))
    )
    train_sales = {
        key: count
        for key, count in sales.items()
        if date(2025, 3, 31) <= key[1] < CUTOFF
    }
    result = learning.forecast_department_demand(spark, data_dir).collect()

    assert_same_rows(
        [(row.department, row.date, row.actual) for row in result],
        {
            (department, day, sales[department, day])
            for department, _ in train_sales
            for day in TEST_WEEK
        },
    )
    assert all(0 <= row.forecast < math.inf for row in result)
    if sum(train_sales.values()) >= 10_000:
        total_abs_error = sum(abs(row.forecast - row.actual) for row in result)
        assert total_abs_error <= 0.3 * sum(row.actual for row in result)


@pytest.mark.parametrize(
    "days", [[25], [1], [1, 25]], ids=["no past", "never again", "always"]
)
def test_predict_reorders_handles_single_class_training_data(spark, days):
    rows = [(user, "tea", april_date(day)) for user in "ab" for day in days]
    items_df = create_jvm_df(
        spark, rows, "user_id string, product_id string, date date"
    )
    first, second = predict_reorders(items_df, CUTOFF).collect()
    assert 0 <= first.probability == second.probability <= 1


@pytest.mark.parametrize("amounts", [[5.0], [0.1] * 3, [0.1, 0.1, 9.0]])
def test_segmentation_handles_fewer_distinct_points_than_clusters(spark, amounts):
    rows = [(str(user), amount) for user, amount in enumerate(amounts)]
    result = segment_customers(
        create_jvm_df(spark, rows, "user_id string, total_amount double")
    ).collect()
    assert len(result) == len(amounts)
    assert len({row.segment for row in result}) == len(set(amounts))


def test_models_have_no_data_leakage_past_cutoff(spark, awkward_dir):
    items_df = read_current(spark, awkward_dir, ORDER_ITEMS)
    products_df = read_current(spark, awkward_dir, PRODUCTS)
    for model in (
        lambda df: predict_reorders(df, CUTOFF).drop("bought_again"),
        lambda df: recommend_products(df, CUTOFF),
        lambda df: forecast_demand(df, products_df, CUTOFF).drop("actual"),
    ):
        assert_same_rows(model(items_df), model(items_df.where(items_df.date < CUTOFF)))
