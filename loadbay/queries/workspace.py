"""Helpers that create an isolated lake for each query."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from loadbay.lake import Lake
from loadbay.scratch import create_scratch_folder
from loadbay.sources.landing import restore_uploads


def create_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in the shared scratch folder, with its own object store and database."""
    root = create_scratch_folder(spark, "lake")
    database = f"shop_{uuid.uuid4().hex}"
    return Lake(root, f"{root}/buckets", database, inventory=f"{root}/inventory")


def create_lake_with_uploads(uploads: DataFrame) -> tuple[Lake, DataFrame]:
    """Write the uploads to a new lake's object store, and return the lake and file manifest."""
    lake = create_lake(uploads.sparkSession)
    return lake, restore_uploads(uploads, lake)
