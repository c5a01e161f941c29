"""Expressions for parsing object keys and building destination keys and URIs."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadbay.datasets import DATASETS, Dataset
from loadbay.lake import ARCHIVE_ZONE, QUARANTINE_ZONE
from loadbay.verdicts import LOADED, QUARANTINE_STATUSES

SUPPORTED_FORMATS = ("csv", "xlsx")
DEFAULT_STORE = "s3://"


def dataset_of(key: Column, datasets: Sequence[Dataset] = DATASETS) -> Column:
    """Return the first dataset name that the key contains as `/<name>/`, or null. Case-sensitive."""
    return F.coalesce(
        *[F.when(key.contains(f"/{spec.name}/"), spec.name) for spec in datasets]
    )


def format_of(key: Column) -> Column:
    """Return `csv` or `xlsx` based on the key's file extension, or null. Case-sensitive."""
    return F.coalesce(
        *[F.when(key.endswith(f".{ext}"), ext) for ext in SUPPORTED_FORMATS]
    )


def build_zone_key(key: Column, status: Column) -> Column:
    """Build the destination key for a file with the given status.

    Archived files keep their full key and quarantined files only their file name. Other keys are
    unchanged.
    """
    file_name = F.substring_index(key, "/", -1)
    quarantine_key = F.concat(F.lit(QUARANTINE_ZONE), status, F.lit("/"), file_name)
    return (
        F.when(status == LOADED, F.concat(F.lit(ARCHIVE_ZONE), key))
        .when(status.isin(*QUARANTINE_STATUSES), quarantine_key)
        .otherwise(key)
    )


def build_object_uri(bucket: Column, key: Column, store: str = DEFAULT_STORE) -> Column:
    """Build an object's URI. Return null if the bucket or key is null."""
    return F.concat(F.lit(_ensure_trailing_slash(store)), bucket, F.lit("/"), key)


def split_uri(uri: Column, store: str = DEFAULT_STORE) -> Column:
    """Split a URI into a struct of `bucket` and `object_key`, or null if it is outside `store`.

    This is the inverse of `build_object_uri`.
    """
    prefix = _ensure_trailing_slash(store)
    parts = F.split(F.substr(uri, F.lit(len(prefix) + 1)), "/", 2)
    location = F.struct(
        F.get(parts, 0).alias("bucket"), F.get(parts, 1).alias("object_key")
    )
    return F.when(uri.startswith(prefix), location)


def _ensure_trailing_slash(store: str) -> str:
    return store if store.endswith("/") else f"{store}/"
