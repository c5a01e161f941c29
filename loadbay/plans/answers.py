"""Run ad hoc SQL against a lake's current tables or a point-in-time snapshot."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loadbay import folders
from loadbay.datasets import DATASETS
from loadbay.lake import Lake
from loadbay.plans.loads import Loader
from loadbay.sources import catalog


def run_and_export_query(
    spark: SparkSession, lake: Lake, text: str, name: str, as_of: datetime | None = None
) -> DataFrame:
    """Run a SQL query, export the result as `name` and return the exported data.

    Loads may run concurrently, but the result never reflects a partial merge. The query first
    runs optimistically, without blocking writers. If a table changes during that attempt, the
    query is retried once while merges are blocked from committing.

    With `as_of`, unqualified table names resolve to snapshots of the data that had arrived by
    that time, rebuilt from the history.
    """

    def stage_result() -> StructType:
        staging_dir.discard()
        session = catalog.create_analyst_session(spark, lake.database)
        for dataset in DATASETS if as_of else ():
            loader = Loader(session, dataset, lake.processed, lake.rejected)
            loader.snapshot(as_of).createTempView(dataset.table)
        return catalog.export_result(
            catalog.run_query(session, text), staging_dir.path
        ).schema

    staging_dir = folders.ScratchDir(spark, lake.results, "_draft")
    result_path = f"{lake.results}/{name}"
    versions = catalog.register_tables(spark, lake)
    try:
        try:
            schema = stage_result()
        except Exception:
            if catalog.table_versions(spark, lake) == versions:
                raise
        if catalog.table_versions(spark, lake) != versions:
            with catalog.steady_tables(spark, lake):
                schema = stage_result()
        folders.rename(spark, staging_dir.path, result_path)
    finally:
        staging_dir.discard()
    return catalog.read_result(spark, result_path, schema)
