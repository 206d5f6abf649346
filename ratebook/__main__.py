"""Command line: list the jobs, run one over a tables folder and write its result,
or run a publishing job into a table store.

    python -m ratebook list
    python -m ratebook run fx_convert --tables /data/tables --out /data/out/fx_convert
    python -m ratebook run billing_active_revenue --set due_date=2019-11-01 --set status=Grace ...
    python -m ratebook import --store /data/imported stg_invoice=/exports/invoice.csv
    python -m ratebook publish rates_build --tables /data/tables --store /data/published
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys
from collections.abc import Callable

from ratebook import catalog
from ratebook.plans import billing_load, rate_checks, rate_jobs
from ratebook.session import build_session
from ratebook.sources import TableStore, Tables, import_files

# Publishing jobs: name -> function of (spark, store, tables).
PUBLISHERS = {
    "stage_load": lambda spark, store, t: billing_load.run_stage_load(
        store, t.stg_domain, t.stg_hosting, t.stg_invoice),
    "billing_batch": lambda spark, store, t: billing_load.run_batch(
        spark, store, t.stg_domain, t.stg_hosting, t.stg_invoice),
    "rates_load": lambda spark, store, t: rate_checks.run_rates_load(
        store, t.currency_d, t.currency_conversion_f),
    "rates_build": lambda spark, store, t: rate_checks.run_rates_build(
        store, t.currency_d, t.currency_conversion_f),
    "convert": lambda spark, store, t: rate_jobs.run_convert(
        store, t.conversion_requests, t.currency_conversion_f),
    "ingest": lambda spark, store, t: rate_jobs.run_ingest(
        store, t.rate_submissions, t.currency_d, t.currency_conversion_f),
    "refresh": lambda spark, store, t: rate_jobs.run_refresh(
        store, t.rate_submissions, t.currency_d, t.currency_conversion_f),
}


def jobs() -> dict:
    """Every job of :mod:`ratebook.catalog`: public functions taking (spark, tables_dir) and
    perhaps parameters with defaults."""
    found = {}
    for name, fn in vars(catalog).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != catalog.__name__:
            continue
        if list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]:
            found[name] = fn
    return found


def parameters(job: Callable, settings: list[str]) -> dict:
    """``name=value`` settings as arguments of a job, of the types of its defaults.

    Raises ``ValueError`` for an unknown name or a value that doesn't fit.
    """
    known = {name: parameter.default for name, parameter in
             list(inspect.signature(job).parameters.items())[2:]}
    found = {}
    for setting in settings:
        name, _, value = setting.partition("=")
        if name not in known:
            raise ValueError(f"{name!r} is none of the job's parameters: {', '.join(known) or '-'}")
        default = known[name]
        found[name] = (dt.date.fromisoformat(value) if isinstance(default, dt.date)
                       else type(default)(value))
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ratebook")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result as Parquet")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--out", required=True, help="new folder for the result")
    run.add_argument("--set", action="append", default=[], metavar="NAME=VALUE",
                     help="a parameter of the job, such as due_date=2019-10-01")
    run.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    load = sub.add_parser("import", help="import CSV files into typed tables of a store")
    load.add_argument("files", nargs="+", metavar="TABLE=PATH", help="a table and its CSV file")
    load.add_argument("--store", required=True, help="root folder of the table store")
    load.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    pub = sub.add_parser("publish", help="run a publishing job into a table store")
    pub.add_argument("job", choices=sorted(PUBLISHERS))
    pub.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    pub.add_argument("--store", required=True, help="root folder of the table store")
    pub.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    if args.command == "import":
        spark = build_session(args.master, "ratebook-import")
        refused = import_files(TableStore(spark, args.store),
                               dict(file.split("=", 1) for file in args.files))
        for table, reason in refused.items():
            print(f"{table}: not imported, {reason}", file=sys.stderr)
        return 1 if refused else 0

    if args.command == "publish":
        spark = build_session(args.master, f"ratebook-{args.job}")
        PUBLISHERS[args.job](spark, TableStore(spark, args.store), Tables(spark, args.tables))
        return 0

    available = jobs()
    if args.command == "list":
        for name, fn in sorted(available.items()):
            print(f"{name:40s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see 'python -m ratebook list'")
    try:
        settings = parameters(available[args.job], args.set)
    except ValueError as error:
        parser.error(str(error))
    spark = build_session(args.master, f"ratebook-{args.job}")
    available[args.job](spark, args.tables, **settings).write.mode(
        "errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
