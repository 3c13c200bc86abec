"""Run a training-data job on a folder of tables, and write its result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from cupel.jobs import discover_jobs
from cupel.llm import jobs
from cupel.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="cupel.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(jobs).items():
        job_parser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        job_parser.add_argument("source", help="the folder of tables")
        job_parser.add_argument("output", help="a new folder for the result")
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    args.job(spark, args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
