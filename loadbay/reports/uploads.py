"""Audit reports for the landing zone."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadbay.functions.headers import normalize_headers, get_required_columns
from loadbay.functions.times import seconds_between, to_utc_date
from loadbay.operators.admission import (
    detect_format,
    match_uploads,
    parse_arrivals,
    route_files,
)
from loadbay.operators.cleaning import union_by_name
from loadbay.operators.joins import join_dimension
from loadbay.scratch import truncate_lineage
from loadbay.sources.workbooks import scan_sheets


def duplicate_uploads(uploads: DataFrame) -> DataFrame:
    """Find uploads that duplicate an earlier upload's `content` and would revert later corrections.

    The content is read once; only its SHA-256 digest is shuffled.
    """
    upload = F.struct(
        "uploaded_at", "file_id", F.struct("bucket", "object_key").alias("place")
    )
    digests = truncate_lineage(
        uploads.select(
            upload.alias("upload"), "size_bytes", F.sha2("content", 256).alias("digest")
        )
    )
    originals = digests.groupBy("digest").agg(
        F.min("upload").alias("original"), F.count("*").alias("copies")
    )
    return (
        join_dimension(
            digests, originals.filter(F.col("copies") > 1), "digest", "inner"
        )
        .filter(F.col("upload.file_id") != F.col("original.file_id"))
        .select(
            "upload.file_id",
            F.col("original.file_id").alias("original_file_id"),
            "size_bytes",
            (F.col("upload.place") == F.col("original.place")).alias("same_place"),
        )
    )


def reconcile_uploads_and_events(uploads: DataFrame, events: DataFrame) -> DataFrame:
    """Count uploads without an event and events without an upload, per bucket and object key."""
    location_columns = ["bucket", "object_key"]
    arrivals = (
        parse_arrivals(events)
        .select("event_id", "event_time", *location_columns)
        .dropna()
        .distinct()
    )
    events_and_uploads = union_by_name(
        [
            match_uploads(arrivals, uploads),
            uploads.select(*location_columns, F.col("file_id").alias("upload_id")),
        ]
    )
    return events_and_uploads.groupBy(*location_columns).agg(
        F.count("upload_id").alias("upload_count"),
        F.count("event_id").alias("event_count"),
        (F.count("upload_id") - F.count_distinct("file_id")).alias(
            "unannounced_uploads"
        ),
        (F.count("event_id") - F.count("file_id")).alias("dangling_events"),
    )


def arrival_event_delays(uploads: DataFrame, events: DataFrame) -> DataFrame:
    """Summarize the delay from upload to first arrival event, per UTC day and dataset.

    Nothing is loaded before that event, so this delay is a lower bound on ingestion latency.
    """
    arrivals = parse_arrivals(events).select("event_time", "bucket", "object_key")
    events_by_file = match_uploads(arrivals, uploads).groupBy("file_id")
    delay = seconds_between(F.col("uploaded_at"), F.col("noticed_at"))
    return (
        route_files(uploads)
        .join(
            events_by_file.agg(F.min("event_time").alias("noticed_at")),
            "file_id",
            "left",
        )
        .groupBy(to_utc_date(F.col("uploaded_at")).alias("upload_day"), "dataset")
        .agg(
            F.count("*").alias("upload_count"),
            F.count_if(delay.isNull()).alias("unannounced_uploads"),
            F.avg(delay).alias("mean_seconds"),
            F.max(delay).alias("max_seconds"),
        )
    )


def sheet_schema_drift(uploads: DataFrame) -> DataFrame:
    """Compare every sheet in the loadable workbooks against its dataset's declared columns.

    Header validation only checks the first sheet, so drift in later sheets silently loads as nulls.
    """
    files = detect_format(route_files(uploads))
    workbooks = files.filter(F.col("dataset").isNotNull() & (F.col("format") == "xlsx"))
    header = F.col("header")
    required_columns = get_required_columns(F.col("dataset"))
    sheets = (
        scan_sheets(workbooks, keep=["file_id", "dataset"])
        .groupBy("file_id", "sheet_no", "dataset")
        .agg(
            normalize_headers(
                F.max(F.when(F.col("row_no") == 1, F.col("values")))
            ).alias("header"),
            F.count_if(F.col("row_no") > 1).alias("data_rows"),
        )
        .withColumns(
            {
                "missing_count": F.size(F.array_except(required_columns, header)),
                "extra_count": F.size(header)
                - F.size(F.array_intersect(required_columns, header)),
                "as_declared": header == required_columns,
            }
        )
    )
    is_corrupt = F.col("sheet_no").isNull()
    is_rejected = (F.col("sheet_no") == 1) & (F.col("missing_count") > 0)
    is_unloadable = F.bool_or(is_corrupt | is_rejected).over(
        Window.partitionBy("file_id")
    )
    return (
        sheets.withColumn("loadable", ~is_unloadable)
        .filter("loadable")
        .drop("header", "loadable")
    )
