"""Small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.rows import create_jvm_df

# Column names that the operators use internally, plus some that need quoting.
CONFLICTING_COLUMNS = (
    "doc_no text_hash row first fingerprint kept key size shard slot part score lines line_nos "
    "words start hash digest item label offset a.b `"
).split()


def random_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def make_corpus(spark: SparkSession, rows) -> DataFrame:
    """Build a multi-partition corpus from (doc_id, text) pairs, adding conflicting columns."""
    docs_df = create_jvm_df(spark, list(rows), "doc_id long, text string").repartition(
        3
    )
    return docs_df.select(
        "*", *(F.lit("own").alias(name) for name in CONFLICTING_COLUMNS)
    )


def id_sort_key(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id


SHARED_LINE = random_text(1, 25)
LONG_TEXT = "\n".join(random_text(seed, 100) for seed in range(1000, 1600))
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "one"),
    (-5, f"{SHARED_LINE}\nÉcole İ 注文 🙂 x y\x1fz\x00"),
    (6, f"{random_text(6, 30)}\n \t{SHARED_LINE.upper()}\r\n{SHARED_LINE}\n"),
    (7, SHARED_LINE),
    (7, SHARED_LINE),
    (8, random_text(8, 40)),
    (8, random_text(88, 40)),
    (9, random_text(8, 40).replace(" ", " \t ")),
    (None, f"{random_text(10, 30)}\n{SHARED_LINE}"),
    (None, None),
    (2**62, LONG_TEXT),
    (11, LONG_TEXT),
    (12, "a" * 50_000),
]
