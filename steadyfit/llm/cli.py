"""Run a job on the text tables in a data directory and write its result."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from steadyfit.catalog import discover_jobs
from steadyfit.llm import jobs
from steadyfit.session import build_session
from steadyfit.sources.commits import publish
from steadyfit.sources.workspace import scratch_scope

JOBS = discover_jobs(jobs)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = _build_parser().parse_args(argv)
    job = JOBS[args.job]
    options = (
        {"out_dir": args.out_dir}
        if "out_dir" in inspect.signature(job).parameters
        else {}
    )
    spark = SparkSession.getActiveSession() or build_session(args.master)
    with scratch_scope(spark):
        result = publish(job(spark, args.data_dir, **options), f"{args.out_dir}/result")
    print(f"wrote {result.count()} rows to {args.out_dir}/result")


def _build_parser() -> argparse.ArgumentParser:
    summaries = (
        f"  {name}: {inspect.getdoc(job).splitlines()[0]}" for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="python -m steadyfit.llm",
        description=__doc__,
        epilog="\n".join(["jobs:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="job")
    parser.add_argument("data_dir", help="the folder that holds the Parquet tables")
    parser.add_argument("out_dir", help="where the job's tables and its `result` go")
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    return parser
