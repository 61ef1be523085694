"""Command-line runner: ``python -m cohort_analytics JOB TABLES OUT [options]``.

Runs one job of ``cohort_analytics.plans`` over a folder of tables and writes
its result as Parquet to OUT. Jobs that judge requests read them from
``--requests`` (a Parquet folder); jobs that change tables take ``--as-of``
and ``--actor``. ``--list`` prints the jobs and their parameters.
"""

from __future__ import annotations

import argparse
import inspect

from .plans import (academic_jobs, access_jobs, change_jobs, intake_jobs, ledger_jobs,
                    lifecycle_jobs, nightly_jobs, quality_jobs, roster_jobs)
from .session import build_session

MODULES = (ledger_jobs, academic_jobs, roster_jobs, access_jobs, quality_jobs, lifecycle_jobs,
           change_jobs, intake_jobs, nightly_jobs)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cohort_analytics", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("out", nargs="?")
    parser.add_argument("--list", action="store_true")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--checkpoint-dir")
    parser.add_argument("--requests", help="Parquet folder of requests for judging jobs")
    parser.add_argument("--as-of", default=None, help="the run's time, e.g. 2027-01-01 00:00:00")
    parser.add_argument("--actor", type=int, default=None)
    parser.add_argument("--query", default=None, help="search text for search jobs")
    parser.add_argument("--cutoff", default=None, help="snapshot time for audit diffs")
    parser.add_argument("--target", default=None, help="folder of a job's named runs")
    parser.add_argument("--run", default=None, help="name of the run, e.g. 2027-01-01")
    args = parser.parse_args(argv)

    table = jobs()
    if args.list or not args.job:
        for name, fn in sorted(table.items()):
            params = [p for p in inspect.signature(fn).parameters if p not in ("spark", "base")]
            print(f"{name}({', '.join(params)})")
        return
    fn = table[args.job]
    spark = build_session(master=args.master)
    if args.checkpoint_dir:
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    kwargs = {}
    params = inspect.signature(fn).parameters
    for key in ("requests", "ids", "student_ids", "export"):
        if key in params:
            kwargs[key] = spark.read.parquet(args.requests)
    if "dest" in params:
        kwargs["dest"] = f"{args.out.rstrip('/')}_json"
    for name, value in (("as_of", args.as_of), ("actor", args.actor), ("query", args.query),
                        ("cutoff", args.cutoff), ("target", args.target), ("run", args.run)):
        if name in params and value is not None:
            kwargs[name] = value
    result = fn(spark, args.tables, **kwargs)
    result.write.mode("overwrite").parquet(args.out)
    spark.stop()


if __name__ == "__main__":
    main()
