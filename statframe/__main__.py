"""Run one named job from the command line.

    python -m statframe JOB FOLDER [--show N] [--tables DIR]
    python -m statframe --list

JOB is a job name from ``statframe.plans`` (for example
``house_price_ols_by_bedroom_report``) and FOLDER holds the raw tables as
``<table>.parquet``.  The job's result is computed in full; ``--show`` prints
its first rows.  Use ``spark-submit`` settings or ``--tables`` to say where
saved tables go.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import DataFrame, SparkSession

PLAN_MODULES = ["census", "houses", "patients", "assays", "readings", "sentences"]


def find_job(name: str):
    for module_name in PLAN_MODULES:
        module = importlib.import_module(f"statframe.plans.{module_name}")
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job: {name}")


def list_jobs() -> list[tuple[str, str]]:
    """(name, first docstring line) of every job in the plan modules."""
    import inspect

    jobs = []
    for module_name in PLAN_MODULES:
        module = importlib.import_module(f"statframe.plans.{module_name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            returns_frame = inspect.signature(fn).return_annotation in ("DataFrame", DataFrame)
            if fn.__module__ == module.__name__ and params == ["spark", "folder"] and returns_frame and fn.__doc__:
                jobs.append((name, inspect.getdoc(fn).splitlines()[0]))
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m statframe", description="Run one statframe job.")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    parser.add_argument("--tables", help="root folder for saved tables")
    args = parser.parse_args(argv)
    if args.list:
        for name, doc in list_jobs():
            print(f"{name:45s} {doc}")
        return
    if not args.job or not args.folder:
        parser.error("JOB and FOLDER are required")
    job = find_job(args.job)
    spark = SparkSession.builder.appName(f"statframe {args.job}").getOrCreate()
    if args.tables:
        spark.conf.set("spark.statframe.tablesDir", args.tables)
    result = job(spark, args.folder)
    if args.show:
        result.show(args.show, truncate=80)
    else:
        result.write.format("noop").mode("overwrite").save()


if __name__ == "__main__":
    main()
