"""Run corpus jobs from a shell or a scheduler."""

import argparse
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from loadbay.session import build_session

Job = Callable[[SparkSession, str], DataFrame]


def run_job(jobs: Mapping[str, Job], argv: Sequence[str] | None = None) -> None:
    """Run the selected job, or the only available one, and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        epilog="\n".join(
            f"{name:26}{job.__doc__.splitlines()[0]}" for name, job in jobs.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.set_defaults(job=next(iter(jobs)))
    if len(jobs) > 1:
        parser.add_argument("job", choices=jobs, metavar="job")
    parser.add_argument(
        "--data", required=True, help="folder of documents, labels and benchmark"
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    jobs[args.job](build_session(), args.data).write.parquet(args.output)
