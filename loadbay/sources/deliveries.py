"""Read many delivered CSV and XLSX files into a single DataFrame.

The readers return a delivery: all rows from readable files plus their lineage columns, where
`row_no` is the 1-based row number within a file. A file that cannot be read in full yields no
data rows, only a single error row with a `cause`, so it does not fail the rest of the batch.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from loadbay.operators.cleaning import apply_schema, get_lineage_columns, union_by_name
from loadbay.operators.joins import join_dimension
from loadbay.scratch import materialize, create_scratch_folder
from loadbay.sources.csv_files import field_positions, scan_csv
from loadbay.sources.parts import PART_BYTES, with_part_count, split_into_parts
from loadbay.sources.workbooks import scan_xlsx

CAUSE_FIELD = StructField("cause", StringType())


def read_files(
    files: DataFrame,
    schema: StructType,
    *,
    csv_by_name: bool = True,
    part_bytes: Mapping[str, int] = PART_BYTES,
    work_folder: str | None = None,
) -> DataFrame:
    """Read the files in a manifest with an explicit schema.

    Args:
        files: The manifest, with headers already scanned. `format` selects each file's reader.
        schema: The columns to return. Missing columns and unparseable values are null, extra
            columns are dropped, and no trimming or type inference is applied.
        csv_by_name: Whether to map CSV fields by header name, as for sheets, or by position.
        part_bytes: Per-format size threshold above which a file is split across tasks.
        work_folder: Scratch folder that holds the parts of split files until the result is consumed.
    """
    columns = schema.fieldNames()
    files = with_part_count(files, part_bytes).withColumns(
        {
            "positions": field_positions(columns, csv_by_name),
            "is_cut": F.col("part_count") > 1,
        }
    )
    file_groups = files.groupBy("format", "is_cut").agg(
        F.sum("size_bytes").alias("total_bytes"),
        F.max(F.array_max("positions")).alias("width"),
    )
    scans = [
        files.select(
            *get_lineage_columns(files), F.lit(None).cast("long").alias("row_no")
        ).limit(0)
    ]
    # There are at most four groups, and only those present add a stage.
    for file_format, is_split, total_bytes, width in file_groups.collect():
        group_files = files.filter(
            (F.col("format") == file_format) & (F.col("is_cut") == is_split)
        )
        parts = split_into_parts(group_files, total_bytes)
        is_csv = file_format == "csv"
        scan = scan_csv(parts, columns, width) if is_csv else scan_xlsx(parts, columns)
        if is_split:
            work_folder = work_folder or create_scratch_folder(
                files.sparkSession, "parts"
            )
            scan = _combine_parts(scan, f"{work_folder}/{file_format}")
        scans.append(scan)
    return apply_schema(union_by_name(scans), StructType([*schema, CAUSE_FIELD]))


def read_csv(
    files: DataFrame, schema: StructType, *, by_name: bool = True
) -> DataFrame:
    """Read a manifest's CSV files, padding short records with nulls and truncating long ones."""
    return read_files(
        files.filter(F.col("format") == "csv"), schema, csv_by_name=by_name
    )


def read_xlsx(files: DataFrame, schema: StructType) -> DataFrame:
    """Read all sheets of a manifest's workbooks, mapping columns by each sheet's header."""
    return read_files(files.filter(F.col("format") == "xlsx"), schema)


def data_rows(delivery: DataFrame) -> DataFrame:
    """Return the rows of the files that were read successfully."""
    return delivery.filter(F.col("cause").isNull()).drop("cause")


def failed_files(delivery: DataFrame) -> DataFrame:
    """Return the `file_id` and `cause` of each file that could not be read."""
    return delivery.filter(F.col("cause").isNotNull()).select("file_id", "cause")


def _combine_parts(scan: DataFrame, work_folder: str) -> DataFrame:
    """Renumber rows across each file's parts. A file with a failed part yields only an error row."""
    decoded = materialize(scan, f"{work_folder}/rows")
    lineage_cols = [name for name in get_lineage_columns(decoded) if name != "row_no"]
    # These windows contain only one row per file part.
    file_window = Window.partitionBy("file_id")
    preceding_window = file_window.orderBy("part_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    part_stats = materialize(
        decoded.groupBy(*lineage_cols, "part_no")
        .agg(F.count("row_no").alias("rows"), F.min("cause").alias("cause"))
        .withColumn("rows_before", F.sum("rows").over(preceding_window))
        .withColumn("cause", F.min("cause").over(file_window)),
        f"{work_folder}/parts",
    )
    offsets = part_stats.filter(F.col("cause").isNull()).select(
        "file_id", "part_no", "rows_before"
    )
    valid_rows = join_dimension(
        decoded, offsets.fillna(0), ["file_id", "part_no"], "inner"
    )
    return union_by_name(
        [
            valid_rows.withColumn("row_no", F.col("row_no") + F.col("rows_before")),
            part_stats.filter(F.col("cause").isNotNull())
            .select(*lineage_cols, "cause")
            .distinct(),
        ]
    )
