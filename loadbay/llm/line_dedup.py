"""Line-level deduplication that keeps each common boilerplate line in only one document."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.llm.corpus import (
    DOC_KEY_COLUMNS,
    MAX_BROADCAST_BYTES,
    broadcast_if_small,
    pack_rows,
    materialize_to_path,
    unpack_rows,
)
from loadbay.llm.line_index import LineIndex


def dedup_lines(
    docs: DataFrame,
    index: LineIndex | None = None,
    *,
    report: bool = True,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Remove each common line from `text`, except in the highest-id document that contains it.

    `index` identifies the common lines and is built from `docs` if omitted. All rows and columns
    are preserved. `report` adds `n_lines`, the original line count, and `dropped_lines`, which
    `restore_lines` uses to undo the change.

    Lines are split on line feeds. A null or empty text counts as one empty line and is unchanged,
    and a text with all its lines removed becomes empty. Duplicate rows count as one document and
    receive the same changes.
    """
    index = index or LineIndex.build(docs)
    duplicate_lines = materialize_to_path(
        index.surplus_lines(docs, max_broadcast_bytes)
    )
    duplicate_lines = broadcast_if_small(
        duplicate_lines, 4 * F.size("line_nos"), max_broadcast_bytes
    )
    text = F.col("row.text").cast("string")
    lines = F.col("lines")
    line_nos = F.col("line_nos")
    rows = pack_rows(docs).join(duplicate_lines, DOC_KEY_COLUMNS, "left")
    rows = rows.withColumn("lines", F.split(F.coalesce(text, F.lit("")), "\n"))

    kept_line_nos = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), line_nos)
    deduplicated_text = F.array_join(
        F.transform(kept_line_nos, lambda line_no: lines[line_no]), "\n"
    )
    output_columns = {
        "text": F.when(line_nos.isNull(), text).otherwise(deduplicated_text)
    }
    if report:
        output_columns["n_lines"] = F.size(lines).cast("long")
        output_columns["dropped_lines"] = F.transform(
            F.coalesce(line_nos, F.array()),
            lambda line_no: F.struct(
                line_no.alias("line_no"), lines[line_no].alias("line")
            ),
        )
    return unpack_rows(rows, output_columns)


def restore_lines(deduplicated: DataFrame) -> DataFrame:
    """Restore the lines removed by `dedup_lines` and drop its report columns."""
    dropped_lines = F.col("dropped_lines")
    n_lines = F.col("n_lines").cast("int")
    kept_line_nos = F.array_except(
        F.sequence(F.lit(0), n_lines - 1), dropped_lines["line_no"]
    )
    kept_lines = F.zip_with(
        kept_line_nos,
        F.slice(F.split("text", "\n"), 1, n_lines - F.size(dropped_lines)),
        lambda line_no, line: F.struct(line_no.alias("line_no"), line.alias("line")),
    )
    text = F.array_join(F.sort_array(F.concat(kept_lines, dropped_lines))["line"], "\n")
    return deduplicated.withColumn("text", text).drop("n_lines", "dropped_lines")
