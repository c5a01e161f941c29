"""End-to-end tests for the corpus queries and pipeline on complete data directories."""

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from loadbay.llm import cli, definitions, queries
from loadbay.llm.corpus import read_table, materialize_to_path
from loadbay.llm.labels import held_out
from loadbay.llm.tokenization import decode_documents, load_default_model
from tests.llm.corpora import EDGE_CASE_ROWS, SHARED_LINE, make_corpus, random_text
from tests.support.compare import assert_same_rows
from tests.support.rows import create_jvm_df


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.deduplicated_lines, definitions.DEDUPLICATED_LINES_SQL),
        (queries.exact_duplicates, definitions.EXACT_DUPLICATES_SQL),
        (queries.deduplicated_substrings, definitions.DEDUPLICATED_SUBSTRINGS_SQL),
    ],
    ids=["lines", "copies", "substrings"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(statement).to_arrow_table()
    result_df = query(spark, sample_dir)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize(
    ("query", "verdict", "label"),
    [
        (queries.quality_scores, "predicted", "quality"),
        (queries.toxicity_severity, "toxic", "toxic"),
    ],
)
def test_predicts_holdout_labels_without_leakage(
    spark, sample_dir, tmp_path, query, verdict, label
):
    labels_df = read_table(spark, sample_dir, "labels")
    flipped_label = F.when(held_out(), 1 - F.col(label)).otherwise(F.col(label))
    labels_df.withColumn(label, flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    read_table(spark, sample_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    scores_df = query(spark, str(tmp_path)).filter("held_out")

    is_correct = scores_df[verdict].cast("int") == labels_df[label]
    assert (
        scores_df.join(labels_df, "doc_id")
        .agg(F.avg(is_correct.cast("int")))
        .first()[0]
        > 0.95
    )


def test_pipeline_applies_every_stage(spark, tmp_path):
    benchmark_text = random_text(-30, 30)
    high_quality = [(n, random_text(n, 60)) for n in range(100, 160)]
    low_quality = [
        (n, random_text(n, 60).upper().replace(" ", "$$$ ")) for n in range(200, 230)
    ]
    with_boilerplate = [
        (n, f"{random_text(n, 60)}\n{SHARED_LINE}") for n in (300, 301, 302)
    ]
    duplicate_or_contaminated = [
        (400, high_quality[0][1].replace(" ", "\t", 1)),
        (401, f"{random_text(401, 30)} {benchmark_text}"),
    ]
    quality_labels = [(n, int(n < 200)) for n, _ in high_quality + low_quality]
    tables = {
        "documents": make_corpus(
            spark,
            [
                *high_quality,
                *low_quality,
                *with_boilerplate,
                *duplicate_or_contaminated,
            ],
        ),
        "benchmark": create_jvm_df(
            spark, [(1, benchmark_text)], "item_id long, text string"
        ),
        "labels": create_jvm_df(spark, quality_labels, "doc_id long, quality int"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")

    tokens_df = corpus_pipeline.run(spark, str(tmp_path))

    expected = [
        *high_quality,
        (300, random_text(300, 60)),
        (301, random_text(301, 60)),
        with_boilerplate[2],
    ]
    assert_same_rows(decode_documents(tokens_df, load_default_model()), expected)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_stages_preserve_input_schema(spark, sample_dir, rows):
    docs = materialize_to_path(
        make_corpus(spark, rows).withColumn("n_chars", F.length("text").cast("long"))
    )
    *filters, (_, tokenize) = corpus_pipeline.STAGES
    for _, stage in filters:
        result_df = materialize_to_path(stage(spark, docs, sample_dir))
        assert result_df.dtypes == docs.dtypes
        assert result_df.filter(
            ~F.length("text").eqNullSafe(F.col("n_chars"))
        ).isEmpty()
    assert tokenize(spark, docs, sample_dir).filter("round_trip").count() == len(rows)


@pytest.mark.parametrize("query", queries.QUERIES, ids=lambda query: query.__name__)
def test_every_query_writes_one_row_per_document(
    spark, sample_dir, tmp_path, monkeypatch, query
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.run_job(
        {"job": query}, ["--data", sample_dir, "--output", str(tmp_path / "result")]
    )
    written_df = spark.read.parquet(str(tmp_path / "result")).select("doc_id")
    assert_same_rows(
        written_df, read_table(spark, sample_dir, "documents").select("doc_id")
    )
