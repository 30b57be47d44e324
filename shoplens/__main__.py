"""Command-line runner: ``python -m shoplens JOB TABLES_DIR [--output PATH] [--store-root PATH]``.

Runs one job from :mod:`shoplens.jobs` on a Spark session (use ``spark-submit -m``
style launchers or plain ``python -m`` with a cluster master configured) and
either writes the result as Parquet to ``--output`` or prints its first rows.
"""

from __future__ import annotations

import argparse
import inspect

from shoplens import jobs
from shoplens.session import build_session


def job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and f.__module__ == jobs.__name__
                  and list(inspect.signature(f).parameters)[:2] in (["spark", "tables_dir"], ["spark", "csv_dir"]))


def job_arguments(job: str, settings) -> dict:
    """Arguments of a job from texts like ``limit=5``; whole numbers become integers."""
    known, found = inspect.signature(getattr(jobs, job)).parameters, {}
    for name, _, value in (s.partition("=") for s in settings):
        if name not in list(known)[2:]:
            raise SystemExit(f"{job} has no argument {name!r}")
        found[name] = int(value) if isinstance(known[name].default, int) else value
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m shoplens", description="Run one shoplens job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables_dir", help="folder holding the input tables as <name>.parquet (load_csv_files: CSV files)")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE",
                        help="argument of the job, such as limit=5, brand=acme or start=2019-12-01")
    parser.add_argument("--output", help="write the result here as Parquet (default: print rows)")
    parser.add_argument("--store-root", help="folder for stored tables (default: under spark.checkpoint.dir)")
    parser.add_argument("--master", help="Spark master, when not given by the launcher")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)

    spark = build_session(master=args.master)
    fn = getattr(jobs, args.job)
    kwargs = job_arguments(args.job, args.set)
    if args.store_root and "store_root" in inspect.signature(fn).parameters:
        kwargs["store_root"] = args.store_root
    result = fn(spark, args.tables_dir, **kwargs)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
