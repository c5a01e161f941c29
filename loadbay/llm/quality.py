"""A quality classifier using gradient-boosted trees on document-level text features."""

from collections import Counter
from math import log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.llm.boosting import GradientBooster, TreeEnsemble
from loadbay.llm.corpus import text_bytes
from loadbay.llm.labels import (
    MAX_TRAINING_ROWS,
    sample_labelled_texts,
    deduplicate_by_doc_id,
)
from loadbay.llm.tasks import flat_map_rows, limit_arrow_batch_size

MIN_SCORE = 0.3

# The fraction of a text's bytes in each class is used as a feature.
_BYTE_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t",
    b"\n",
    b".,;:",
    b"!?",
    b"#$%&*+=@^_~",
    b"|<>[]{}/\\",
    bytes(range(128, 256)),
)
_BYTE_CLASS_MATRIX = np.array(
    [[byte in byte_class for byte in range(256)] for byte_class in _BYTE_CLASSES], float
)


def extract_text_features(text: bytes) -> list[float]:
    """Return length, byte distribution and repetition features. All are 0 for empty text."""
    n_bytes = max(len(text), 1)
    byte_freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / n_bytes
    nonzero_freqs = byte_freqs[byte_freqs > 0]
    words = text.lower().split()
    n_words = max(len(words), 1)
    word_counts = Counter(words)
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    n_lines = max(len(lines), 1)
    return [
        *(_BYTE_CLASS_MATRIX @ byte_freqs).tolist(),
        float(-nonzero_freqs @ np.log2(nonzero_freqs)),
        log1p(len(words)),
        len(text) / n_words,
        len(words) / n_lines,
        (len(words) - len(word_counts)) / n_words,
        (max(word_counts.values(), default=1) - 1) / n_words,
        sum(map(bytes.__eq__, words, words[1:])) / n_words,
        (len(words[1:]) - len(set(zip(words, words[1:])))) / n_words,
        (len(lines) - len(set(lines))) / n_lines,
        sum(line.endswith((b".", b"?", b'"')) for line in lines) / n_lines,
    ]


def _to_feature_matrix(features) -> np.ndarray:
    return np.asarray(features, float).reshape(-1, len(extract_text_features(b"")))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    *,
    max_rows: int = MAX_TRAINING_ROWS,
    booster: GradientBooster = GradientBooster(),
) -> TreeEnsemble:
    """Train a classifier for a binary column of `labels` on at most `max_rows` labelled documents.

    Features are extracted on the executors, so raw text is never collected to the driver. Null
    labels are ignored. With no labels, the model scores every text 0.5.
    """
    examples = flat_map_rows(
        sample_labelled_texts(docs, labels, label_col, max_rows),
        lambda doc_id, label, text: [(doc_id, label, extract_text_features(text))],
        "doc_id long, label int, statistics array<double>",
    )
    sample = deduplicate_by_doc_id(examples).toArrow().sort_by("doc_id")
    features = _to_feature_matrix(sample["statistics"].combine_chunks().flatten())
    return booster.fit(features, (sample["label"].to_numpy() > 0).astype(float))


def _build_score_column(docs: DataFrame, model: TreeEnsemble) -> Column:
    @F.arrow_udf("double")
    def quality_score(texts: pa.Array) -> pa.Array:
        return pa.array(
            model.predict(
                _to_feature_matrix(
                    [extract_text_features(text.as_py()) for text in texts]
                )
            )
        )

    limit_arrow_batch_size(docs.sparkSession)
    return quality_score(text_bytes())


def score_quality(docs: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Add `score`, the probability that a row's text is high quality, without a shuffle.

    The score depends only on the text, so duplicates score the same. Null text is treated as empty.
    """
    return docs.withColumn("score", _build_score_column(docs, model))


def filter_by_quality(
    docs: DataFrame, model: TreeEnsemble, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that score at least `min_score`, with their columns unchanged."""
    return docs.filter(_build_score_column(docs, model) >= min_score)
