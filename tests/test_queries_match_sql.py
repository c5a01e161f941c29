"""Tests that each query with an SQL definition matches DuckDB's result for that SQL."""

import pytest
from pyspark.sql import DataFrameWriter

from loadbay.queries.definitions import load_sql_definitions
from loadbay.queries.index import all_queries
from tests.support.compare import assert_same_rows, get_physical_plan

SQL_DEFINITIONS = load_sql_definitions()


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture each written DataFrame's physical plan, as many queries do their work in writes."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    return plans


@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_query_matches_sql_definition(spark, data_dir, duck, name, written_plans):
    result_df = all_queries()[name](spark, data_dir)
    expected = duck.sql(SQL_DEFINITIONS[name]).to_arrow_table()

    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)
    for slow_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert slow_operator not in "".join(
            [*written_plans, get_physical_plan(result_df)]
        )
