"""Validate arrival events and files to determine whether they can be loaded."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, TimestampType

from loadbay import verdicts
from loadbay.datasets import DATASETS, Dataset
from loadbay.functions.headers import normalize_headers, get_required_columns
from loadbay.functions.object_keys import dataset_of, format_of, build_object_uri
from loadbay.lake import Lake
from loadbay.operators.cleaning import union_by_name
from loadbay.operators.joins import as_of_join, join_dimension
from loadbay.sources.headers import scan_headers
from loadbay.sources.landing import find_uploads
from loadbay.sources.parts import repartition_by_size

# The columns from `inspect_files` that are persisted in a manifest.
INSPECTED_COLUMNS = {
    "file_id": LongType(),
    "bucket": StringType(),
    "object_key": StringType(),
    "uploaded_at": TimestampType(),
    "path": StringType(),
    "size_bytes": LongType(),
    "modified_micros": LongType(),
    "digest": StringType(),
    "dataset": StringType(),
    "format": StringType(),
    "header": ArrayType(StringType()),
    "body_start": LongType(),
    "verdict": StringType(),
    "cause": StringType(),
}

_ENVELOPE_SCHEMA = """
    event struct<detail: struct<bucket: struct<name: variant>, object: struct<key: variant>>>,
    complete boolean
"""
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_arrivals(events: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Add the `bucket` and `object_key` parsed from each event's JSON payload.

    Both are null unless the payload is exactly one JSON value and both fields are strings.
    """
    # Spark accepts truncated JSON and trailing content. A sentinel field detects both.
    envelope = F.concat(
        F.lit('{"event":'), F.col(payload_col), F.lit(',"complete":true}')
    )
    bucket = _extract_json_string(F.col("_parsed.event.detail.bucket.name"))
    key = _extract_json_string(F.col("_parsed.event.detail.object.key"))
    # Trailing content could parse as extra envelope fields, but those are invalid in an array.
    is_single_value = (
        F.json_array_length(F.concat(F.lit("["), F.col(payload_col), F.lit("]"))) == 1
    )
    is_valid = (
        F.col("_parsed.complete")
        & is_single_value
        & bucket.isNotNull()
        & key.isNotNull()
    )
    return (
        events.withColumn(
            "_parsed", F.from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)
        )
        .withColumns(
            {"bucket": F.when(is_valid, bucket), "object_key": F.when(is_valid, key)}
        )
        .drop("_parsed")
    )


def _extract_json_string(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def validate_arrivals(arrivals: DataFrame) -> DataFrame:
    """Add an `error` to routed events with a missing bucket or key, or an unknown folder."""
    is_missing_details = F.col("bucket").isNull() | F.col("object_key").isNull()
    error = F.when(is_missing_details, verdicts.MISSING_DETAILS_ERROR).when(
        F.col("dataset").isNull(), verdicts.UNKNOWN_FOLDER_ERROR
    )
    return arrivals.withColumn("error", error)


def route_files(files: DataFrame, datasets: Sequence[Dataset] = DATASETS) -> DataFrame:
    """Add the `dataset` that each `object_key` belongs to, or null."""
    return files.withColumn("dataset", dataset_of(F.col("object_key"), datasets))


def detect_format(files: DataFrame) -> DataFrame:
    """Add the `format` inferred from each `object_key`, or null if it is not supported."""
    return files.withColumn("format", format_of(F.col("object_key")))


def route_arrivals(events: DataFrame) -> DataFrame:
    """Parse, route and validate events without opening their files. Supports streaming input."""
    arrivals = detect_format(route_files(parse_arrivals(events)))
    uri = build_object_uri(F.col("bucket"), F.col("object_key"))
    return validate_arrivals(arrivals.withColumn("uri", uri))


def match_uploads(arrivals: DataFrame, uploads: DataFrame) -> DataFrame:
    """Add the `file_id` of the latest upload to each event's bucket and key as of `event_time`."""
    matched = as_of_join(
        arrivals,
        uploads,
        ["bucket", "object_key"],
        at="event_time",
        since="uploaded_at",
        tie_break=F.col("file_id"),
        match=F.struct("file_id"),
    )
    return matched.select(*arrivals.columns, "match.file_id")


def locate_uploads(
    arrivals: DataFrame,
    lake: Lake,
    inventory: DataFrame | None,
    seen_uploads: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return the events with their upload's `file_id`, and a manifest that includes new uploads.

    An `inventory` lists every version of a key. Without one, an event resolves to the object
    currently at its bucket and key, falling back to the latest match in `seen_uploads`.
    """
    if inventory is not None:
        return match_uploads(arrivals, inventory), inventory
    current_uploads = find_uploads(arrivals, lake)
    join_keys = ["bucket", "object_key"]
    past_uploads = seen_uploads.join(
        arrivals.select(*join_keys).distinct(), join_keys, "left_semi"
    )
    uploads = union_by_name(
        [current_uploads.withColumn("is_there", F.lit(True)), past_uploads]
    )
    latest = F.max_by("file_id", F.struct("is_there", "uploaded_at", "file_id")).alias(
        "file_id"
    )
    return (
        join_dimension(arrivals, uploads.groupBy(*join_keys).agg(latest), join_keys),
        current_uploads,
    )


def select_referenced_uploads(arrivals: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return the uploads referenced by at least one matched event, once each."""
    return uploads.join(arrivals.select("file_id").distinct(), "file_id", "left_semi")


def with_arrival_time(files: DataFrame) -> DataFrame:
    """Default `arrived_at`, which determines load order, to the upload time if it is absent."""
    if "arrived_at" in files.columns:
        return files
    return files.withColumn("arrived_at", F.col("uploaded_at"))


def check_headers(
    files: DataFrame, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """Add the required columns `missing` from each header, ignoring order, case and extras."""
    required = get_required_columns(F.col("dataset"), datasets)
    return files.withColumn(
        "missing", F.array_except(required, normalize_headers(F.col("header")))
    )


def classify_files(files: DataFrame) -> DataFrame:
    """Add the validation `verdict` and `status_code`. A missing file also has no header."""
    verdict = (
        F.when(F.col("object_key").isNull(), verdicts.MISSING_DETAILS)
        .when(F.col("dataset").isNull(), verdicts.UNKNOWN_FOLDER)
        .when(F.col("file_id").isNull(), verdicts.PROCESSING_ERROR)
        .when(F.col("format").isNull(), verdicts.UNSUPPORTED_FORMAT)
        .when(F.col("missing").isNull(), verdicts.PROCESSING_ERROR)
        .when(F.size("missing") > 0, verdicts.INVALID_SCHEMA)
        .otherwise(verdicts.ADMITTED)
    )
    codes = F.create_map(
        *[F.lit(item) for pair in verdicts.STATUS_CODES.items() for item in pair]
    )
    return files.withColumn("verdict", verdict).withColumn(
        "status_code", codes[F.col("verdict")]
    )


def inspect_files(
    files: DataFrame,
    datasets: Sequence[Dataset] = DATASETS,
    scan_filter: Column | None = None,
) -> DataFrame:
    """Validate the headers of a manifest of routed files, without moving the files.

    Every file that is not admitted gets a `cause`. Files are not opened if they have no dataset
    or format, or do not satisfy `scan_filter`.
    """
    is_routed = F.col("dataset").isNotNull()
    should_scan = is_routed if scan_filter is None else is_routed & scan_filter
    headers = scan_headers(repartition_by_size(detect_format(files)), should_scan)
    verdict = F.col("verdict")
    missing_columns_message = F.concat(
        F.lit("missing columns: "), F.array_join("missing", ", ")
    )
    cause = F.when(verdict == verdicts.INVALID_SCHEMA, missing_columns_message).when(
        verdict != verdicts.ADMITTED, F.coalesce("cause", verdict)
    )
    return classify_files(check_headers(headers, datasets)).withColumn("cause", cause)
