"""Run the jobs from a shell or a scheduler: `python -m loadbay <command>`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.datasets import DATASETS
from loadbay.lake import Lake
from loadbay.operators.cleaning import COUNT_COLUMNS
from loadbay.plans.answers import run_and_export_query
from loadbay.plans.dispatch import dispatch_uploads
from loadbay.plans.gate import gate
from loadbay.plans.ingest import check_tables, ingest
from loadbay.plans.loads import Loader, load_dataset
from loadbay.plans.maintenance import TARGET_FILE_BYTES, compact_table, roll_back
from loadbay.plans.notices import send_notifications
from loadbay.queries.index import all_queries
from loadbay.session import build_session
from loadbay.sources import catalog
from loadbay.sources.extracts import EVENT_SCHEMA
from loadbay.sources.logs import new_batch_id
from loadbay.streaming.arrivals import stream_arrivals, stream_ingest

_DATASETS = {dataset.name: dataset for dataset in DATASETS}

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the first rows of its result."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("loadbay").setLevel(logging.INFO)
    report_df = args.command(build_session(dict(args.conf)), args)
    if report_df is not None:
        report_df.show(args.rows, truncate=False)


def _run_load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load a file or directory into a dataset's table."""
    log_df = load_dataset(
        spark, _DATASETS[args.dataset], args.input, args.processed, args.rejected
    )
    return _summarize_files(
        log_df.withColumn("loaded", F.col("cause").isNull()), "loaded"
    )


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Validate, load and archive pending files in the raw zones, and retry earlier failures."""
    outcomes_df = ingest(spark, _build_lake(args), retry_damaged=args.retry_damaged)
    send_notifications(spark, _build_lake(args))
    return _summarize_files(outcomes_df, "dataset", "outcome")


def _run_gate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Validate the files referenced by arrival events and quarantine invalid ones."""
    events_df = spark.read.schema(EVENT_SCHEMA).json(args.events)
    return (
        gate(events_df, _build_lake(args))
        .groupBy("verdict", "status_code")
        .count()
        .orderBy("verdict")
    )


def _run_dispatch(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the files that passed validation and write a notification for each."""
    notifications_df = dispatch_uploads(spark, _build_lake(args))
    return (
        notifications_df.groupBy("dataset", "status")
        .count()
        .orderBy("dataset", "status")
    )


def _run_watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream arrival events from a directory and ingest the files they reference."""
    query = stream_ingest(
        stream_arrivals(spark, args.events), _build_lake(args), args.checkpoint
    )
    if args.once:
        query.processAllAvailable()
        query.stop()
    query.awaitTermination()


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a SQL query on the curated tables and export the result as CSV."""
    return run_and_export_query(
        spark, _build_lake(args), args.text, args.name or new_batch_id(), args.as_of
    )


def _run_compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compact a table's small files into fewer, larger files."""
    lake = _build_lake(args)
    dataset = _DATASETS[args.dataset]
    partitions_df = compact_table(spark, dataset, lake.processed, args.target_mb << 20)
    catalog.register_tables(spark, lake, [dataset])
    return partitions_df.orderBy("partition")


def _run_rollback(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Roll back a table's rows that arrived within a time range."""
    lake = _build_lake(args)
    dataset = _DATASETS[args.dataset]
    roll_back(
        Loader(spark, dataset, lake.processed, lake.rejected), args.start, args.end
    )
    return check_tables(spark, lake, [dataset])


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a predefined query on a data directory."""
    result_df = all_queries()[args.name](spark, args.data)
    if not args.output:
        return result_df
    result_df.write.parquet(args.output)
    return spark.read.schema(result_df.schema).parquet(args.output)


def _build_lake(args: argparse.Namespace) -> Lake:
    return Lake(
        args.root, args.store, args.database, tuple(args.bucket), args.inventory
    )


def _summarize_files(files_df: DataFrame, *keys: str) -> DataFrame:
    sum_exprs = [F.sum(name).alias(name) for name in COUNT_COLUMNS]
    return (
        files_df.groupBy(*keys)
        .agg(F.count("*").alias("files"), *sum_exprs)
        .orderBy(*keys)
    )


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _format_query_list() -> str:
    return "\n".join(
        f"  {name:32}{inspect.getdoc(query).splitlines()[0]}"
        for name, query in all_queries().items()
    )


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--conf", type=_parse_setting, action="append", default=[], help="Spark setting"
    )
    common.add_argument(
        "--rows", type=int, default=20, help="how many result rows to print"
    )

    lake = argparse.ArgumentParser(add_help=False)
    lake.add_argument(
        "--root", required=True, help="folder of the tables, logs and results"
    )
    lake.add_argument(
        "--store", default="s3://", help="URI prefix or folder of the buckets"
    )
    lake.add_argument(
        "--bucket", action="append", default=[], help="bucket to list; may repeat"
    )
    lake.add_argument(
        "--inventory", help="Parquet folder in which the store lists its uploads"
    )
    lake.add_argument(
        "--database", default=Lake.database, help="catalog database of the tables"
    )

    events = argparse.ArgumentParser(add_help=False)
    events.add_argument(
        "--events", required=True, help="folder of events as JSON lines"
    )

    parser = argparse.ArgumentParser(prog="loadbay", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, command: Command, *parents: argparse.ArgumentParser):
        subparser = subparsers.add_parser(
            name,
            parents=[common, *parents],
            help=command.__doc__,
            description=command.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        return subparser

    load = add_command("load", _run_load)
    load.add_argument("dataset", choices=_DATASETS)
    load.add_argument(
        "--input", required=True, help="a delivered file or a folder of them"
    )
    load.add_argument("--processed", required=True, help="folder of the curated tables")
    load.add_argument("--rejected", required=True, help="folder of the reject logs")

    add_command("ingest", _run_ingest, lake).add_argument(
        "--retry-damaged", action="store_true", help="read even damaged files again"
    )
    add_command("gate", _run_gate, lake, events)
    add_command("dispatch", _run_dispatch, lake)

    watch = add_command("watch", _run_watch, lake, events)
    watch.add_argument(
        "--checkpoint", required=True, help="folder of the stream's progress"
    )
    watch.add_argument(
        "--once", action="store_true", help="stop when no event is waiting"
    )

    sql = add_command("sql", _run_sql, lake)
    sql.add_argument("text", help="a query over products, orders and order_items")
    sql.add_argument(
        "--name", help="new folder for the answer, within the lake's results"
    )
    sql.add_argument(
        "--as-of",
        type=_parse_timestamp,
        help="read the tables as they stood then (UTC)",
    )

    compact = add_command("compact", _run_compact, lake)
    compact.add_argument("dataset", choices=_DATASETS)
    compact.add_argument(
        "--target-mb", type=int, default=TARGET_FILE_BYTES >> 20, help="file size"
    )

    rollback = add_command("rollback", _run_rollback, lake)
    rollback.add_argument("dataset", choices=_DATASETS)
    rollback.add_argument(
        "--start", type=_parse_timestamp, required=True, help="first instant withdrawn"
    )
    rollback.add_argument(
        "--end", type=_parse_timestamp, required=True, help="first instant that stays"
    )

    query = add_command("query", _run_query)
    query.epilog = f"queries:\n{_format_query_list()}"
    query.add_argument("name", choices=all_queries(), metavar="name")
    query.add_argument("--data", required=True, help="folder of the Parquet extracts")
    query.add_argument("--output", help="new folder for the whole result, as Parquet")
    return parser
