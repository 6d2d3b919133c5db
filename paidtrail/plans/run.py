"""Command-line runner: ``python -m paidtrail.plans.run JOB TABLES_DIR [--out FOLDER] [--show N]``.

Runs one job over a folder of tables with the library's recommended session
settings.  Jobs that publish tables or exports write them below ``--out`` (or the
session's ``paidtrail.output.dir`` / ``spark.checkpoint.dir``); the returned
report is either shown (``--show``) or written as Parquet to ``--save``.
"""

from __future__ import annotations

import argparse
import inspect

from paidtrail.plans import jobs
from paidtrail.session import build_session


def available_jobs() -> dict:
    """Public job functions of :mod:`paidtrail.plans.jobs` taking (spark, tables_dir)."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters.values())
        names = [p.name for p in params]
        if names[:2] == ["spark", "tables_dir"] and all(p.default is not p.empty for p in params[2:]):
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    catalog = available_jobs()
    parser = argparse.ArgumentParser(description="Run one paidtrail job over a folder of tables.")
    parser.add_argument("job", choices=sorted(catalog))
    parser.add_argument("tables_dir", help="folder holding sessions, leads, vk_ads and ya_ads Parquet tables")
    parser.add_argument("--out", help="folder for published tables and exports")
    parser.add_argument("--save", help="write the returned report as Parquet here (overwrite)")
    parser.add_argument("--show", type=int, default=20, help="rows of the report to print (0 for none)")
    parser.add_argument("--master", help="Spark master, e.g. local[*]; default: from spark-submit")
    args = parser.parse_args(argv)

    conf = {"paidtrail.output.dir": args.out} if args.out else {}
    spark = build_session(f"paidtrail-{args.job}", args.master, conf)
    report = catalog[args.job](spark, args.tables_dir)
    if args.save:
        report.write.mode("overwrite").parquet(args.save)
    if args.show:
        report.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
