"""Score toxicity as expected severity, using ordinal regression on term features.

Terms are words and their stems (fixed-length prefixes). In inflected languages, each form of an
insult may be too rare to learn from, while the shared stem is frequent enough.
"""

from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.llm.corpus import materialize_to_path, text_bytes
from loadbay.llm.labels import (
    MAX_TRAINING_ROWS,
    sample_labelled_texts,
    deduplicate_by_doc_id,
)
from loadbay.llm.ordinal import OrdinalModel, CooMatrix, fit_ordinal
from loadbay.llm.tasks import flat_map_rows, map_slices, batch_to_rows
from loadbay.scratch import scratch_scope

# Severity grades: clean, mild, strong and severe.
N_GRADES = 4
STEM_LENGTHS = (5, 7)

_PUNCTUATION_TO_SPACE = bytes.maketrans(punctuation.encode(), b" " * len(punctuation))
# Sentinel counted once per document to get the class sizes. Real terms are never empty.
_ALL_DOCUMENTS_TERM = ""


@dataclass(frozen=True)
class ToxicityModel:
    """A vocabulary mapping terms to feature indices, and the ordinal regression fitted on it."""

    vocabulary: Mapping[str, int]
    regression: OrdinalModel


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    *,
    n_grades: int = N_GRADES,
    graded: bool = False,
    max_rows: int = MAX_TRAINING_ROWS,
    max_terms: int = 20_000,
    max_cells: int = 2_000_000,
    min_evidence: float = 11.0,
    l2: float = 0.3,
) -> ToxicityModel:
    """Train a severity model on the `label_col` column of `labels`, where 0 means clean.

    If `graded` is set, labels are grades and are clipped to 0 .. `n_grades` - 1. Otherwise they are
    binary flags, and toxic documents are binned into grades by quantiles of toxic term intensity.

    At most `max_rows` documents are sampled. Features are the terms associated with toxic documents
    whose likelihood-ratio statistic is at least `min_evidence`, limited to the top `max_terms`
    that fit in a sparse matrix of `max_cells` entries. Only that matrix is collected to the driver.
    Null labels are ignored. With no toxic examples, the model scores every document as clean.
    """
    with scratch_scope(docs.sparkSession, "toxicity"):
        sample = materialize_to_path(
            sample_labelled_texts(docs, labels, label_col, max_rows)
        )
        toxic_terms = (
            _select_toxic_terms(sample, min_evidence).limit(max_terms).toArrow()
        )
        toxic_terms = toxic_terms.filter(
            toxic_terms["documents"].to_numpy().cumsum() <= max_cells
        )
        vocabulary = {
            term: index for index, term in enumerate(toxic_terms["term"].to_pylist())
        }
        examples = flat_map_rows(
            sample,
            lambda doc_id, grade, text: [
                (doc_id, grade, *_extract_features(text, vocabulary))
            ],
            "doc_id long, label int, columns array<int>, values array<double>",
        )
        table = deduplicate_by_doc_id(examples).toArrow().sort_by("doc_id")

    features = _to_sparse_matrix(
        batch_to_rows(table.select(["columns", "values"])), len(vocabulary)
    )
    grades = table["label"].to_numpy().clip(0, n_grades - 1)
    if not grades.any():
        return ToxicityModel(
            {}, OrdinalModel(np.zeros(0), np.full(n_grades - 1, np.inf))
        )
    if not graded:
        intensity = features.times(toxic_terms["log_odds"].to_numpy())
        grades = _grade_by_intensity(grades > 0, intensity, n_grades)
    return ToxicityModel(
        vocabulary,
        _fit_weighted_ordinal(features, grades, n_grades, toxic_terms["log_odds"], l2),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, expected `severity`, median `grade`, `score` and `toxic` for each row.

    `score` is the probability of any grade above clean, and `toxic` is true if it is at least 0.5.
    The full text is scored, without a shuffle. Null or empty text has no features and gets the
    model's baseline score. Duplicate rows and rows with a null id are scored normally.
    """

    def score_batch(batch):
        rows = (
            _extract_features(text, model.vocabulary)
            for text in batch["text"].to_pylist()
        )
        exceedance_probs = model.regression.exceedance(
            _to_sparse_matrix(rows, len(model.vocabulary))
        )
        grades = (exceedance_probs >= 0.5).sum(axis=1)
        return (
            batch["doc_id"],
            exceedance_probs.sum(axis=1),
            grades,
            exceedance_probs[:, 0],
            grades > 0,
        )

    return map_slices(
        docs.select(F.col("doc_id").cast("long"), text_bytes()),
        score_batch,
        "doc_id long, severity double, grade int, score double, toxic boolean",
    )


def _tokenize(text: bytes) -> list[str]:
    return (
        text.translate(_PUNCTUATION_TO_SPACE).decode(errors="replace").lower().split()
    )


def _extract_terms(words: list[str]) -> list[str]:
    """Return the words and their stems. A trailing hyphen keeps stems distinct from words."""
    return words + [
        word[:n] + "-" for n in STEM_LENGTHS for word in words if len(word) >= n
    ]


def _extract_features(
    text: bytes, vocabulary: Mapping[str, int]
) -> tuple[list[int], list[float]]:
    """Return the feature indices and values of the in-vocabulary terms in `text`.

    Each value is the square root of the term frequency per 100 words. The word count is increased
    by 50 to smooth short texts.
    """
    words = _tokenize(text)
    counts = Counter(filter(vocabulary.__contains__, _extract_terms(words)))
    values = [(100 * count / (len(words) + 50)) ** 0.5 for count in counts.values()]
    return [vocabulary[term] for term in counts], values


def _to_sparse_matrix(
    rows: Iterable[tuple[list[int], list[float]]], n_columns: int
) -> CooMatrix:
    lengths, columns, values = [], [], []
    for row_columns, row_values in rows:
        lengths.append(len(row_columns))
        columns += row_columns
        values += row_values
    row_indices = np.repeat(np.arange(len(lengths)), np.array(lengths, np.intp))
    coo_arrays = row_indices, np.array(columns, np.intp), np.array(values)
    return CooMatrix(len(lengths), n_columns, *coo_arrays)


def _count_document_frequencies(batch: pa.RecordBatch) -> tuple:
    doc_freq, toxic_doc_freq = Counter(), Counter()
    for _, grade, text in batch_to_rows(batch):
        terms = {_ALL_DOCUMENTS_TERM, *_extract_terms(_tokenize(text))}
        doc_freq.update(terms)
        if grade > 0:
            toxic_doc_freq.update(terms)
    return (
        list(doc_freq),
        list(doc_freq.values()),
        [toxic_doc_freq[term] for term in doc_freq],
    )


def _select_toxic_terms(sample: DataFrame, min_evidence: float) -> DataFrame:
    """Select terms overrepresented in toxic documents, sorted by descending G-test statistic."""
    partial_counts = map_slices(
        sample, _count_document_frequencies, "term string, n long, toxic long", 8 << 20
    )
    agg_exprs = F.sum("n").alias("documents"), F.sum("toxic").alias("toxic")
    counts = materialize_to_path(
        partial_counts.groupBy("term").agg(*agg_exprs).filter("toxic > 0")
    )
    class_counts = counts.filter(F.col("term") == F.lit(_ALL_DOCUMENTS_TERM)).first()
    toxic_prior = (
        (class_counts.toxic + 0.5) / (class_counts.documents + 1)
        if class_counts
        else 0.5
    )

    n_docs = F.col("documents")
    n_toxic = F.col("toxic")
    n_clean = n_docs - n_toxic
    g_statistic = 2 * sum(
        F.when(observed > 0, observed * F.log(observed / (n_docs * prior))).otherwise(0)
        for observed, prior in ((n_toxic, toxic_prior), (n_clean, 1 - toxic_prior))
    )
    log_odds = F.log((n_toxic / toxic_prior + 1) / (n_clean / (1 - toxic_prior) + 1))
    return (
        counts.filter((n_toxic > n_docs * toxic_prior) & (g_statistic >= min_evidence))
        .orderBy(g_statistic.desc(), "term")
        .select("term", "documents", log_odds.alias("log_odds"))
    )


def _grade_by_intensity(
    is_toxic: np.ndarray, intensity: np.ndarray, n_grades: int
) -> np.ndarray:
    bin_edges = np.quantile(
        intensity[is_toxic], np.arange(1, n_grades - 1) / (n_grades - 1)
    )
    return np.where(is_toxic, 1 + np.searchsorted(bin_edges, intensity), 0)


def _fit_weighted_ordinal(
    features: CooMatrix,
    grades: np.ndarray,
    n_grades: int,
    log_odds: pa.ChunkedArray,
    l2: float,
) -> OrdinalModel:
    """Fit with weaker regularization on terms with higher log-odds (Wang and Manning, 2012)."""
    scale = log_odds.to_numpy()
    scaled = features._replace(values=features.values * scale[features.columns])
    model = fit_ordinal(scaled, grades, n_grades, l2)
    return OrdinalModel(model.weights * scale, model.thresholds)
