"""Consecutive positions 0..n-1 in a total order, computed without one big partition.

A window ``row_number()`` with no partition sends every row to one task.
Instead the rows are range-sorted across partitions and written once with
``monotonically_increasing_id`` (partition number in the high bits, the
row's place inside its partition in the low bits); writing pins the
partitioning, so every later read sees the same ids.  A row's position is
its place inside its partition plus the number of rows in all earlier
partitions: a table with one row per partition, safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PARTITION_SHIFT = 2**33


def consecutive_positions(
    df: DataFrame, order: list[Column | str], path: str, name: str = "position"
) -> DataFrame:
    """``df`` plus a ``name`` column numbering its rows 0..n-1 in ``order``.

    ``order`` must be a total order (ties broken), so positions do not
    depend on the partitioning.  The sorted rows are stored at ``path``.
    """
    df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).write.parquet(path)
    stored = df.sparkSession.read.parquet(path)
    part = F.floor(F.col("_mid") / F.lit(_PARTITION_SHIFT)).cast("long")
    sizes = stored.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    positioned = stored.join(F.broadcast(offsets), part == F.col("_part"))
    position = F.col("_offset") + F.col("_mid") % F.lit(_PARTITION_SHIFT)
    return positioned.select(*df.columns, position.cast("long").alias(name))
