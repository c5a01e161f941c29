"""Tests for the quality and toxicity models, evaluated on held-out rows."""

import numpy as np
import pytest

from loadbay.llm.boosting import GradientBooster
from loadbay.llm.labels import sample_labelled_texts
from loadbay.llm.ordinal import CooMatrix, fit_ordinal
from loadbay.llm.quality import filter_by_quality, score_quality, train_quality_model
from loadbay.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, random_text
from tests.support.compare import assert_same_rows
from tests.support.rows import create_jvm_df


def make_labels(spark, rows):
    edge_cases = [(None, 1), (1000, None), *rows[:3]]
    return create_jvm_df(spark, [*rows, *edge_cases], "doc_id long, label int")


def make_toxic_text(seed: int, grade: int) -> str:
    """Generate text with synthetic insults whose count increases with `grade`."""
    insults = [f"Grr{(seed + n) % 5}!" for n in range(2 * grade * grade)]
    return " ".join([random_text(seed, 80, 300), *insults])


def test_quality_model_learns_from_structural_features(spark):
    transforms = [
        str,
        str,
        lambda text: text.upper().replace(" ", "!! "),
        lambda text: text[:9] * 40,
    ]
    rows = [
        (n, transforms[n % 4](random_text(n, 20 + n % 50))) for n in range(1000, 1300)
    ]
    labels = [(n, int(n % 4 < 2)) for n in range(1000, 1200)]
    model = train_quality_model(
        make_corpus(spark, rows * 2), make_labels(spark, labels), "label"
    )

    filtered_df = filter_by_quality(make_corpus(spark, rows[200:]), model)
    assert_same_rows(
        filtered_df, make_corpus(spark, [row for row in rows[200:] if row[0] % 4 < 2])
    )
    scores = score_quality(make_corpus(spark, EDGE_CASE_ROWS), model).collect()
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scores
    )
    assert len({row.score for row in scores if not row.text}) == 1


@pytest.mark.parametrize("graded", [True, False], ids=["grades", "flags"])
def test_severity_increases_with_grade(spark, graded):
    grades = {n: max(n % 6 - 2, 0) for n in range(1000, 1420)}
    rows = [(n, make_toxic_text(n, grades[n])) for n in grades]
    labels_df = make_labels(
        spark, [(n, min(grades[n], 3 if graded else 1)) for n in range(1000, 1300)]
    )
    model = train_toxicity_model(
        make_corpus(spark, rows), labels_df, "label", graded=graded
    )

    scores = score_toxicity(
        make_corpus(spark, [*rows[300:], *EDGE_CASE_ROWS]), model
    ).collect()

    assert len(scores) == 120 + len(EDGE_CASE_ROWS)
    assert all(row.toxic == (grades.get(row.doc_id, 0) > 0) for row in scores)
    assert (
        np.mean([abs(row.severity - grades.get(row.doc_id, 0)) for row in scores])
        < 0.15
    )


def test_detects_unseen_insult_variants_by_stem(spark):
    # The insult is synthetic and has a different suffix in every text.
    rows = [
        (n, random_text(n, 60, 300) + f" Grrölp{n}" * (n % 4 == 0))
        for n in range(1000, 1300)
    ]
    labels_df = make_labels(spark, [(n, int(n % 4 == 0)) for n in range(1000, 1200)])
    model = train_toxicity_model(make_corpus(spark, rows), labels_df, "label")

    scores_df = score_toxicity(make_corpus(spark, rows[200:]), model)

    assert_same_rows(
        scores_df.select("doc_id", "toxic"), [(n, n % 4 == 0) for n, _ in rows[200:]]
    )


def test_models_trained_without_labels_accept_all_documents(spark):
    empty_df = make_corpus(spark, [])
    docs_df = make_corpus(spark, EDGE_CASE_ROWS)
    quality_model = train_quality_model(empty_df, make_labels(spark, []), "label")
    toxicity_model = train_toxicity_model(empty_df, make_labels(spark, []), "label")
    assert filter_by_quality(docs_df, quality_model).count() == len(EDGE_CASE_ROWS)
    assert (
        score_toxicity(docs_df, toxicity_model)
        .filter("toxic OR severity <> 0")
        .isEmpty()
    )
    assert (
        score_quality(empty_df, quality_model).isEmpty()
        and score_toxicity(empty_df, toxicity_model).isEmpty()
    )


def test_training_sample_respects_max_rows(spark):
    docs_df = make_corpus(spark, [(n, "x") for n in range(500)])
    labels = [(n, 1) for n in range(500)]
    assert (
        sample_labelled_texts(
            docs_df, make_labels(spark, labels), "label", max_rows=60
        ).count()
        == 60
    )


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).normal(size=(3000, 4))
    labels = (features[:, 0] > 0.3) ^ (features[:, 2] > -0.5)
    model = GradientBooster(feature_share=1).fit(
        features[:2000], labels[:2000].astype(float)
    )
    assert np.mean((model.predict(features[2000:]) > 0.5) == labels[2000:]) > 0.97


def test_ordinal_regression_recovers_true_parameters():
    rng = np.random.default_rng(0)
    weights = np.array([1.5, -1.0, 0.0])
    thresholds = np.array([-1.0, 0.5, 2.0])
    values = rng.normal(size=(8000, 3))
    grades = np.searchsorted(
        thresholds, values @ weights + rng.logistic(size=len(values))
    )
    features = CooMatrix(
        *values.shape, *np.indices(values.shape).reshape(2, -1), values.ravel()
    )
    model = fit_ordinal(features, grades, n_grades=4, l2=0.0)
    assert model.weights == pytest.approx(weights, abs=0.1)
    assert model.thresholds == pytest.approx(thresholds, abs=0.1)
