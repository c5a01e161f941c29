"""SQL access to a lake: table registration, analyst queries and result export."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import partial
from urllib.parse import unquote

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    MapType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from loadbay import folders
from loadbay.datasets import DATASETS, Dataset
from loadbay.lake import Lake
from loadbay.operators.cleaning import union_by_name
from loadbay.session import run_concurrently
from loadbay.sources.tables import (
    NULL_PARTITION,
    stored_partitions,
    table_folder,
    table_path,
)

# ANSI SQL, as analysts write it for other engines: "name" is an identifier and times are UTC.
ANALYST_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.ansi.doubleQuotedIdentifiers": "true",
    "spark.sql.session.timeZone": "UTC",
}

_NESTED_TYPES = (ArrayType, MapType, StructType, VariantType)
_CSV_TYPES = (
    StringType,
    NumericType,
    BooleanType,
    DateType,
    TimestampType,
    TimestampNTZType,
)
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def table_name(lake: Lake, dataset: Dataset) -> str:
    """Return the quoted, database-qualified name of a curated table."""
    return f"{_quote_identifier(lake.database)}.{_quote_identifier(dataset.table)}"


def register_tables(
    spark: SparkSession, lake: Lake, datasets: Sequence[Dataset] = DATASETS
) -> list[str]:
    """Register or refresh the tables in the catalog and return their versions.

    Safe to rerun after every load. Raises if a table name is already registered to another lake.
    """
    with steady_tables(spark, lake, datasets) as versions:
        return versions


@contextmanager
def steady_tables(
    spark: SparkSession, lake: Lake, datasets: Sequence[Dataset] = DATASETS
) -> Iterator[list[str]]:
    """Register the tables and yield their versions, locking them against merges until exit."""
    location = _quote_literal(folders.qualify_path(spark, lake.processed))
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(lake.database)} LOCATION {location}"
    )
    with _lock_tables(spark, lake, datasets) as versions:
        run_concurrently(
            spark,
            *[partial(_register_table, spark, lake, dataset) for dataset in datasets],
        )
        yield versions


def table_versions(spark: SparkSession, lake: Lake) -> list[str]:
    """Return each table's version, which changes whenever its files change."""
    with _lock_tables(spark, lake, DATASETS) as versions:
        return versions


@contextmanager
def _lock_tables(
    spark: SparkSession, lake: Lake, datasets: Sequence[Dataset]
) -> Iterator[list[str]]:
    """Lock the tables in name order to avoid deadlocks, and yield their versions."""
    with ExitStack() as locks:
        yield [
            locks.enter_context(table_folder(spark, dataset, lake.processed).steady())
            for dataset in sorted(datasets, key=lambda dataset: dataset.table)
        ]


def _register_table(spark: SparkSession, lake: Lake, dataset: Dataset) -> None:
    name = table_name(lake, dataset)
    path = folders.qualify_path(spark, table_path(dataset, lake.processed))
    folders.make_dirs(spark, path)
    partition_clause = (
        f"PARTITIONED BY ({_quote_identifier(dataset.partition_by)})"
        if dataset.partition_by
        else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({dataset.schema.toDDL()}) "
        f"USING parquet {partition_clause} LOCATION {_quote_literal(path)}"
    )
    metadata = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    registered_path = next(
        (row.data_type for row in metadata if row.col_name == "Location"), "no folder"
    )
    if path not in (
        folders.qualify_path(spark, candidate)
        for candidate in (registered_path, unquote(registered_path))
    ):
        raise ValueError(
            f"{name} stands for {registered_path}, not {path}; use another database"
        )
    if dataset.partition_by:
        _sync_partitions(spark, lake, dataset)
    spark.catalog.refreshTable(name)


def _sync_partitions(spark: SparkSession, lake: Lake, dataset: Dataset) -> None:
    """Sync the catalog with the non-empty stored partitions, dropping any emptied by a merge."""
    name = table_name(lake, dataset)
    partition_column = dataset.partition_by
    stored = stored_partitions(spark, dataset, lake.processed)
    partition_name = F.coalesce(
        F.col(partition_column).cast("string"), F.lit(NULL_PARTITION)
    )
    registered = {
        row[0]
        for row in listed_partitions(spark, lake, dataset)
        .select(partition_name)
        .collect()
    }
    if to_add := stored - registered:
        spark.sql(
            f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(_partition_specs(partition_column, to_add))}"
        )
    if to_drop := registered - stored:
        spark.sql(
            f"ALTER TABLE {name} DROP IF EXISTS {', '.join(_partition_specs(partition_column, to_drop))}"
        )


def listed_partitions(spark: SparkSession, lake: Lake, dataset: Dataset) -> DataFrame:
    """Return a table's partition dates from the catalog, including the null partition."""
    partition_date = F.substring_index("partition", "=", -1).try_cast("date")
    partitions = spark.sql(f"SHOW PARTITIONS {table_name(lake, dataset)}")
    return partitions.select(partition_date.alias(dataset.partition_by))


def partition_row_counts(
    spark: SparkSession, lake: Lake, dataset: Dataset
) -> DataFrame:
    """Return the `record_count` of each registered partition, queried through the catalog."""
    partition_column = dataset.partition_by
    partitions = listed_partitions(spark, lake, dataset)
    counts = (
        spark.table(table_name(lake, dataset))
        .groupBy(F.col(partition_column).alias("counted"))
        .count()
    )
    return partitions.join(
        counts, F.col(partition_column).eqNullSafe(F.col("counted")), "left"
    ).select(partition_column, F.coalesce("count", F.lit(0)).alias("record_count"))


def table_row_count(spark: SparkSession, table: str) -> DataFrame:
    """Return the `record_count` of a registered table."""
    return spark.sql(
        "SELECT count(*) AS record_count FROM IDENTIFIER(:name)", {"name": table}
    )


def record_counts(
    spark: SparkSession, lake: Lake, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """Return `record_count` per `table_name`, queried through the catalog as a post-load check."""
    return union_by_name(
        [
            table_row_count(spark, table_name(lake, dataset)).select(
                F.lit(dataset.table).alias("table_name"), "record_count"
            )
            for dataset in datasets
        ]
    )


def create_analyst_session(
    spark: SparkSession, database: str | None = None
) -> SparkSession:
    """Create a session with the same catalog and tuning, but its own dialect and temporary views."""
    session = spark.newSession()
    for name, value in (spark.conf.getAll | ANALYST_SETTINGS).items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    if database:
        session.catalog.setCurrentDatabase(_quote_identifier(database))
    return session


def run_sql(spark: SparkSession, text: str, database: str | None = None) -> DataFrame:
    """Run an analyst's query, resolving unqualified table names against `database`."""
    return run_query(create_analyst_session(spark, database), text)


def run_query(session: SparkSession, text: str) -> DataFrame:
    """Run a single query, rejecting any other kind of statement before it executes."""
    query = text.rstrip("; \t\r\n")
    try:
        # Spark's grammar only allows queries in parentheses, so other statements fail to parse.
        return session.sql(f"({query}\n)")
    except ParseException as error:
        raise ValueError(
            f"only a single, well-formed query can be answered: {error}"
        ) from error


def export_result(df: DataFrame, path: str) -> DataFrame:
    """Write a query result to a new directory as CSV with a header, and read it back.

    Types that CSV does not support are written as strings: nested types as JSON, binary as hex.
    Duplicate column names are suffixed with their position.
    """
    csv_df = _to_csv_compatible(df)
    # In a single-column result, an unquoted null would be a blank line, which readers skip.
    null_value = '""' if len(csv_df.columns) == 1 else ""
    csv_df.write.options(**_CSV_OPTIONS, nullValue=null_value).csv(path)
    return read_result(df.sparkSession, path, csv_df.schema)


def read_result(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an exported result. Strings round-trip unchanged, except that empty ones become null."""
    return spark.read.schema(schema).options(**_CSV_OPTIONS, multiLine="true").csv(path)


def _to_csv_compatible(df: DataFrame) -> DataFrame:
    lowercase_names = [name.lower() for name in df.columns]
    df = df.toDF(
        *[
            f"{name}_{index + 1}" if name.lower() in lowercase_names[:index] else name
            for index, name in enumerate(df.columns)
        ]
    )
    string_columns = {}
    for field in df.schema:
        column = F.col(_quote_identifier(field.name))
        if isinstance(field.dataType, _NESTED_TYPES):
            string_columns[field.name] = F.to_json(column)
        elif isinstance(field.dataType, BinaryType):
            string_columns[field.name] = F.hex(column)
        elif not isinstance(field.dataType, _CSV_TYPES):
            string_columns[field.name] = column.cast("string")
    return df.withColumns(string_columns)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _partition_specs(partition_column: str, partitions: Iterable[str]) -> list[str]:
    values = [
        "NULL" if name == NULL_PARTITION else _quote_literal(name)
        for name in sorted(partitions)
    ]
    return [
        f"PARTITION ({_quote_identifier(partition_column)} = {value})"
        for value in values
    ]
