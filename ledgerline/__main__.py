"""Run one job over a folder of tables: ``python -m ledgerline JOB TABLES_DIR [--out PATH]``.

Without ``--out`` the first rows are printed; with it the result is
written there as Parquet.  ``--as-of`` and ``--storage`` set the run date
and the folder jobs store tables in.
"""

from __future__ import annotations

import argparse
import inspect

from .plans import jobs
from .session import AS_OF_CONF, STORAGE_CONF, build_session


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__ and name not in ("read", "run_date")
    }


def main(argv: list[str] | None = None) -> None:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="ledgerline", description=__doc__)
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("tables_dir")
    parser.add_argument("--out")
    parser.add_argument("--as-of")
    parser.add_argument("--storage")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)
    conf = {}
    if args.as_of:
        conf[AS_OF_CONF] = args.as_of
    if args.storage:
        conf[STORAGE_CONF] = args.storage
    spark = build_session(args.master, **conf)
    result = registry[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
