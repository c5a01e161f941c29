"""Document keys and helpers for joining per-document results back to a corpus.

Every operator takes a DataFrame with `doc_id` and `text` and follows these rules:

- Null text is treated as an empty string. Text is never truncated.
- A document is a distinct (id, text) pair, so duplicate rows count as one document. Each row gets
  its document's result. Deduplication keeps only one row of each retained document.
- Documents are ordered by id, with nulls last and ties broken by a hash of the text.
- No other column is read, regardless of its name. Operators that pass columns through overwrite
  any that share a name with an output column.
- Empty input produces empty output with the usual schema.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.scratch import materialize, create_scratch_folder, scratch_scope
from loadbay.session import session_settings

DOC_KEY_COLUMNS = ["doc_no", "text_hash"]
DOC_KEY_SCHEMA = "doc_no long, text_hash long"
MAX_BROADCAST_BYTES = 32 << 20

_NULL_ID_SENTINEL = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels` or `benchmark` table from a data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_bytes() -> Column:
    """Return `text` as UTF-8 bytes, which Python splits, strips and lowercases by ASCII rules."""
    return text_or_empty().cast("binary").alias("text")


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace with a single space."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def build_document_key() -> list[Column]:
    """Build the non-null `DOC_KEY_COLUMNS` used to identify and order documents."""
    doc_no = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL))
    return [doc_no.alias("doc_no"), F.xxhash64(text_or_empty()).alias("text_hash")]


def decode_doc_id(doc_no: Column) -> Column:
    """Recover `doc_id` from `doc_no`, mapping the sentinel back to null."""
    return F.nullif(doc_no, F.lit(_NULL_ID_SENTINEL))


def materialize_to_path(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize a DataFrame to shared storage and immediately clean up its shuffle files."""
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, path)


def settled(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a step to materialize its result and then delete its intermediate tables."""

    @wraps(step)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        path = create_scratch_folder(df.sparkSession, "result")
        with scratch_scope(df.sparkSession, "work"):
            return materialize_to_path(step(df, *args, **kwargs), path)

    return wrapper


def broadcast_if_small(
    df: DataFrame, payload_bytes: Column | int = 0, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its estimated size is within `max_bytes`.

    `payload_bytes` is the per-row size beyond a few numeric columns. Larger DataFrames are left to
    a shuffle join.
    """
    estimated_bytes = df.agg(F.sum(F.lit(payload_bytes) + 64)).first()[0] or 0
    return F.broadcast(df) if estimated_bytes <= max_bytes else df


def pack_rows(docs: DataFrame) -> DataFrame:
    """Pack each row into a `row` struct alongside its key to avoid column name collisions."""
    return docs.select(*build_document_key(), F.struct("*").alias("row"))


def unpack_rows(df: DataFrame, results: dict[str, Column]) -> DataFrame:
    """Unpack the `row` struct and add `results`, replacing same-named columns in place."""
    # Compute results before unpacking so that the row's own columns cannot shadow their inputs.
    results_struct = F.struct(*(result.alias(name) for name, result in results.items()))
    packed_df = df.select("row", results_struct.alias("made"))
    columns = {
        name.lower(): packed_df[struct_name][name].alias(name)
        for struct_name in packed_df.columns
        for name in packed_df.schema[struct_name].dataType.names
    }
    return packed_df.select(*columns.values())


def exclude_documents(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop the rows that match `keys_df` on `DOC_KEY_COLUMNS`."""
    excluded_df = broadcast_if_small(
        materialize_to_path(keys_df.select(DOC_KEY_COLUMNS))
    )
    return (
        pack_rows(docs).join(excluded_df, DOC_KEY_COLUMNS, "left_anti").select("row.*")
    )


def select_kept_documents(docs: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Return one row for each document marked `kept` in `decisions_df`.

    `decisions_df` must also contain `DOC_KEY_COLUMNS` and `n_rows`. Only duplicate rows go through
    an aggregation; all other kept rows bypass it.
    """
    flagged_df = materialize_to_path(
        decisions_df.filter(~F.col("kept") | (F.col("n_rows") > 1)).select(
            *DOC_KEY_COLUMNS, "kept"
        )
    )
    packed_df = pack_rows(docs)
    result_df = packed_df.join(
        broadcast_if_small(flagged_df), DOC_KEY_COLUMNS, "left_anti"
    )
    if not (duplicate_keys_df := flagged_df.filter("kept")).isEmpty():
        duplicates_df = packed_df.join(
            broadcast_if_small(duplicate_keys_df), DOC_KEY_COLUMNS, "left_semi"
        )
        result_df = result_df.unionByName(duplicates_df.dropDuplicates(DOC_KEY_COLUMNS))
    return result_df.select("row.*")


def expand_decisions_to_rows(decisions_df: DataFrame) -> DataFrame:
    """Explode each document's decision into `n_rows` rows, with at most one marked `kept`."""
    exploded_df = decisions_df.withColumn(
        "row_no", F.explode(F.sequence(F.lit(1), "n_rows"))
    )
    return exploded_df.withColumns(
        {
            "doc_id": decode_doc_id(F.col("doc_no")),
            "kept": F.col("kept") & (F.col("row_no") == 1),
        }
    )
