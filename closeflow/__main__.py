"""Command line: run one job over a folder of tables and show or write its report.

    python -m closeflow close_set_based_job /data/tables --show 20
    python -m closeflow family_profile /data/tables --output /data/reports/family_profile
    python -m closeflow close_one_family /data/tables --set only=AC0011234567 --set preview=true --show 20
    python -m closeflow --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from closeflow.plans import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def options(job: str) -> dict[str, inspect.Parameter]:
    """What can be set for a job, by name: its parameters after the session and the folder."""
    return dict(list(inspect.signature(getattr(jobs, job)).parameters.items())[2:])


def parsed(job: str, settings: list[str]) -> dict[str, str | bool]:
    """Arguments of a job from name=value texts. Raises ValueError for names and values that it does not take."""
    known, found = options(job), {}
    for setting in settings:
        name, _, value = setting.partition("=")
        if name not in known:
            raise ValueError(f"{job} has no option {name!r}; it takes {', '.join(known) or 'none'}")
        if isinstance(known[name].default, bool):
            if value.lower() not in ("true", "false"):
                raise ValueError(f"{name} is true or false, not {value!r}")
            found[name] = value.lower() == "true"
        else:
            found[name] = value
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="closeflow", description="Run one closeflow job over a folder of tables.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="set an option of the job (see --list)")
    parser.add_argument("--output", help="write the report as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name in job_names():
            doc = (inspect.getdoc(getattr(jobs, name)) or "").splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}{''.join(f' [{option}]' for option in options(name))}")
        return 0
    if args.job not in job_names() or not args.tables:
        parser.error("give a job name from --list and a tables folder")
    try:
        settings = parsed(args.job, args.set)
    except ValueError as error:
        parser.error(str(error))
    spark = SparkSession.builder.appName(f"closeflow-{args.job}").getOrCreate()
    report = getattr(jobs, args.job)(spark, args.tables, **settings)
    if args.output:
        report.write.mode("errorifexists").parquet(args.output)
    if args.show:
        report.show(args.show, truncate=False)
    if not args.output and not args.show:
        report.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
