"""Shared pieces of the operators that fit a model: bounded training samples and the held-out fold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_held_out_fold(id_col: str = "doc_id", folds: int = 4, fold: int = 2) -> Column:
    """True for the fold that models never learn from; a null id counts as held out."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold, F.lit(True))


def bounded_sample(rows: DataFrame, class_col: str, per_class: int, seed: int = 7) -> DataFrame:
    """About ``per_class`` rows of every class (all rows of smaller classes), drawn evenly over the table."""
    counts = {r[0]: r[1] for r in rows.groupBy(class_col).count().collect() if r[0] is not None}
    return rows.sampleBy(class_col, {k: min(1.0, per_class / n) for k, n in counts.items()}, seed)
