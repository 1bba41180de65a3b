"""Run one report or job from the command line.

    python -m ledgerloom REPORT ROOT [--out PATH] [--tables PATH] [--store STORE_ID] [--show N]

REPORT is a function name from ``ledgerloom.plans.reports`` or
``ledgerloom.plans.jobs``; ROOT is the folder holding the landed tables.
With --out the result is written as Parquet partitioned by store (when it
has a store_id column); otherwise the first rows are shown.  --tables is the
folder of maintained tables: jobs such as ``shop_ingest`` write there, and
the dashboard reads from there if it is given.
"""

from __future__ import annotations

import argparse
import inspect

from ledgerloom.plans import jobs, reports
from ledgerloom.session import build_session


def _runnable() -> dict:
    out = {}
    for mod in (reports, jobs):
        for name, fn in vars(mod).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != mod.__name__:
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]:
                out[name] = fn
    return out


def main() -> None:
    runnable = _runnable()
    p = argparse.ArgumentParser(prog="ledgerloom", description=__doc__,
                                formatter_class=argparse.RawDescriptionHelpFormatter)
    p.add_argument("report", choices=sorted(runnable))
    p.add_argument("root")
    p.add_argument("--out")
    p.add_argument("--tables", help="folder of maintained tables")
    p.add_argument("--store", help="limit the dashboard to one store")
    p.add_argument("--show", type=int, default=20)
    a = p.parse_args()
    fn = runnable[a.report]
    takes = inspect.signature(fn).parameters
    options = {}
    if a.tables:
        options["out" if "out" in takes else "tables"] = a.tables
    elif "out" in takes:
        p.error(f"{a.report} writes tables: name their folder with --tables")
    if a.store:
        options["store_id"] = a.store
    if unknown := options.keys() - takes.keys():
        p.error(f"{a.report} takes no {', '.join(sorted(unknown))}")
    spark = build_session()
    df = fn(spark, a.root, **options)
    if a.out:
        w = df.write.mode("overwrite")
        if "store_id" in df.columns:
            w = w.partitionBy("store_id")
        w.parquet(a.out)
    else:
        df.show(a.show, truncate=False)


if __name__ == "__main__":
    main()
