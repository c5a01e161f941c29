"""Expressions for validating a file's header against its dataset's required columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadbay.datasets import DATASETS, Dataset


def normalize_headers(header: Column) -> Column:
    """Lowercase an array of header cells, preserving whitespace and order."""
    return F.transform(header, lambda cell: F.lower(cell))


def get_required_columns(
    dataset: Column, datasets: Sequence[Dataset] = DATASETS
) -> Column:
    """Return the named dataset's required columns as an array, or null for an unknown name."""
    return F.coalesce(
        *[F.when(dataset == spec.name, F.lit(spec.columns)) for spec in datasets]
    )
