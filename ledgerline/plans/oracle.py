"""Collects the DuckDB SQL kept beside each query's code, ready to run.

Each ``<query>.sql`` file states, over views named after the raw tables,
what the job of the same name returns; tests run both and compare.
``$AS_OF`` and ``$LATE_CUTOFF`` stand for the jobs' run date and cutoff.
"""

from __future__ import annotations

from importlib import resources

from .jobs import LATE_CUTOFF, SNAPSHOT_RUN_DATE

SQL_PACKAGES = ("ledgerline.operators", "ledgerline.sources", "ledgerline.streaming", "ledgerline.plans")


def oracle_queries(as_of: str = SNAPSHOT_RUN_DATE, late_cutoff: str = LATE_CUTOFF) -> dict[str, str]:
    out = {}
    for package in SQL_PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                text = entry.read_text(encoding="utf-8")
                text = text.replace("$AS_OF", f"DATE '{as_of}'")
                text = text.replace("$LATE_CUTOFF", f"TIMESTAMPTZ '{late_cutoff}+00'")
                out[entry.name[: -len(".sql")]] = text
    return dict(sorted(out.items()))
