"""Joins of a large row set with a smaller keyed set, safe against a hot key.

A landing file may hold a large share of all rows, so a
plain shuffle join would send that share to one task.  ``join_small``
first counts the small side: under ``max_rows`` it is broadcast (the count
is the proof of its size) and the large side is never shuffled; above it
the join is salted, each large row going to one of ``buckets`` copies of
its key, so a hot key is spread over ``buckets`` tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest small side broadcast to every task (rows of a few narrow columns).
MAX_BROADCAST_ROWS = 2_000_000
# Copies of each small-side key when the join is salted instead.
SALT_BUCKETS = 32


def salted_join(
    large: DataFrame,
    small: DataFrame,
    key: str,
    how: str,
    salt_columns: list[str],
    buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """Join on ``key`` spreading every key over ``buckets`` partitions.

    The large side's bucket is a hash of ``salt_columns`` (deterministic, so
    a retried task rebuilds the same rows); the small side is replicated
    once per bucket with ``explode``.  Valid for inner, left outer, left
    semi and left anti joins: each large row meets exactly one copy.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in salt_columns]), F.lit(buckets)).cast("int")
    salted_large = large.withColumn("_salt", salt)
    copies = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return salted_large.join(copies, [key, "_salt"], how).drop("_salt")


def join_small(
    large: DataFrame,
    small: DataFrame,
    key: str,
    how: str,
    salt_columns: list[str],
    max_rows: int = MAX_BROADCAST_ROWS,
    buckets: int = SALT_BUCKETS,
    small_rows: int | None = None,
) -> DataFrame:
    """Broadcast ``small`` when its counted size is within ``max_rows``, else salt the join.

    ``small_rows`` passes a count the caller already holds for ``small``.
    """
    rows = small.count() if small_rows is None else small_rows
    if rows <= max_rows:
        return large.join(F.broadcast(small), key, how)
    return salted_join(large, small, key, how, salt_columns, buckets)
