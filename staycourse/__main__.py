"""Run a job from the command line: ``python -m staycourse JOB DATA_DIR``."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Sequence

from staycourse.catalog import all_jobs
from staycourse.cluster import build_session


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job, show or write its result, and return the exit code."""
    jobs = all_jobs()
    job_help = (
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="staycourse",
        description="Student dropout risk jobs on Spark.",
        epilog="jobs:\n" + "\n".join(job_help),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="job", help="one of the jobs listed below"
    )
    parser.add_argument("data_dir", help="folder with the input tables")
    parser.add_argument(
        "--output-dir", help="folder for the job's tables, models and progress"
    )
    parser.add_argument(
        "--result", help="new folder for the whole result, in place of a preview"
    )
    parser.add_argument(
        "--validate-only", action="store_true", help="check, but do not train"
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of the Spark settings"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    args = parser.parse_args(argv)

    job = jobs[args.job]
    options = {"output_dir": args.output_dir, "validate_only": args.validate_only}
    options = {name: value for name, value in options.items() if value}
    for name in options.keys() - inspect.signature(job).parameters:
        parser.error(f"{args.job} does not take --{name.replace('_', '-')}")

    spark_conf = dict(entry.partition("=")[::2] for entry in args.conf)
    result = job(build_session(args.master, spark_conf), args.data_dir, **options)
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show(truncate=False)
    stage_failed = (
        args.job == "run_full_study" and not result.filter("status != 'ok'").isEmpty()
    )
    return int(stage_failed)


if __name__ == "__main__":
    sys.exit(main())
