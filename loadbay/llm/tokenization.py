"""SentencePiece encoding and decoding of a corpus, without a shuffle."""

import os

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.llm.corpus import text_or_empty
from loadbay.llm.pieces import PieceModel
from loadbay.llm.tasks import BATCH_BYTES, map_slices

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"


def load_default_model(model_dir: str | None = None) -> PieceModel:
    """Load the 32,000-piece model from `model_dir`, which defaults to `$TOKENIZER_DIR`."""
    return PieceModel.read(
        os.path.join(model_dir or os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    )


def encode_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize each row, returning `doc_id`, `token_ids`, `n_tokens` and `round_trip`.

    `round_trip` is true if decoding the ids reproduces the text.

    Token ids match the SentencePiece library, without BOS or EOS tokens. The exception is U+2581,
    which SentencePiece treats as a space. Here it uses byte fallback to keep encoding lossless.
    Null or empty text produces no ids, and invalid UTF-8 is replaced with U+FFFD. Duplicate rows
    and rows with a null id are encoded normally.
    """

    def encode_batch(batch):
        token_ids = model.encode(batch["text"])
        round_trip_ok = pc.equal(model.decode(token_ids), batch["text"])
        return (
            batch["doc_id"],
            token_ids,
            pc.list_value_length(token_ids),
            round_trip_ok,
        )

    text = F.make_valid_utf8(text_or_empty()).cast("binary").alias("text")
    schema_ddl = "doc_id long, token_ids array<int>, n_tokens long, round_trip boolean"
    texts = docs.select(F.col("doc_id").cast("long"), text)
    return map_slices(texts, encode_batch, schema_ddl, BATCH_BYTES)


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's `token_ids`, returning `doc_id` and `text`.

    A null array decodes to an empty string. Null, special and unknown ids are skipped, and
    invalid UTF-8 is replaced with U+FFFD.
    """
    token_ids = F.coalesce("token_ids", F.array()).cast("array<int>").alias("token_ids")
    decoded = map_slices(
        encoded.select(F.col("doc_id").cast("long"), token_ids),
        lambda batch: (batch["doc_id"], model.decode(batch["token_ids"])),
        "doc_id long, text binary",
    )
    return decoded.withColumn("text", F.make_valid_utf8(F.col("text").cast("string")))
