"""Tests for recommendation scores (against brute force) and shuffle size, on synthetic purchases."""

import math
import random
from collections import defaultdict

import pytest

from loadbay.models import recommendations
from loadbay.operators import baskets
from tests.support.rows import april_date, create_jvm_df
from tests.support.shuffles import measure_shuffle_bytes


def collect_recommendations(spark, products_by_user):
    rows = [
        (user, str(product), april_date(1))
        for user in products_by_user
        for product in products_by_user[user]
    ]
    items_df = create_jvm_df(
        spark, rows, "user_id string, product_id string, date date"
    )
    return recommendations.recommend_products(items_df, april_date(2)).collect()


def test_scores_match_brute_force_for_split_and_unsplit_keys(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "MAX_OWNED_PER_TASK", 5)
    monkeypatch.setattr(baskets, "MAX_BASKETS_PER_TASK", 15)
    rng = random.Random(5)
    products_by_user = {
        str(user): {
            str(user % 4 * 8 + rng.randrange(12)) for _ in range(rng.randint(1, 12))
        }
        for user in range(120)
    }
    buyers_by_product = defaultdict(set)
    for user, products in products_by_user.items():
        for product in products:
            buyers_by_product[product].add(user)

    def compute_expected_score(purchased, candidate):
        base_rate = len(buyers_by_product[candidate]) / len(products_by_user)
        total_gain = 0
        for product in purchased:
            cooccurrences = len(
                buyers_by_product[product] & buyers_by_product[candidate]
            )
            gain = (cooccurrences - len(buyers_by_product[product]) * base_rate) / (
                len(buyers_by_product[product]) + 10
            )
            total_gain += gain if cooccurrences >= 3 and gain >= 0.1 else 0
        return base_rate + total_gain / math.sqrt(len(purchased))

    result = sorted(collect_recommendations(spark, products_by_user))

    for user, purchased in products_by_user.items():
        scores = {
            candidate: compute_expected_score(purchased, candidate)
            for candidate in buyers_by_product.keys() - purchased
        }
        rows = [row for row in result if row.user_id == user]
        assert [row.rank for row in rows] == list(range(1, 11))
        assert [row.score for row in rows] == pytest.approx(
            sorted(scores.values())[::-1][:10]
        )
        assert all(
            row.score == pytest.approx(scores.pop(row.product_id)) for row in rows
        )


def test_high_volume_users_do_not_cause_candidate_pair_explosion(spark):
    rng = random.Random(6)
    products_by_user = {
        str(user): rng.sample(range(20_000), 200) for user in range(300)
    }
    pair_count = len(products_by_user) * math.comb(200, 2)
    products_by_user |= {"guest": range(20_000), "wholesale": range(20_000, 20_300)}
    assert (
        measure_shuffle_bytes(
            spark, lambda: collect_recommendations(spark, products_by_user)
        )
        < 10 * pair_count
    )
