"""Intermediate tables in the shared folder, and joins that depend on their size."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import new_run_folder

BROADCAST_ROWS = 400_000  # of a few numbers each
ROW = "_row"
FILE_SHIFT = 40  # a file has fewer than 2**40 rows


def stored(rows: DataFrame, label: str) -> DataFrame:
    """The same rows, written to the shared folder once and read from there."""
    folder = new_run_folder(rows.sparkSession, label)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def numbered(rows: DataFrame, label: str) -> DataFrame:
    """The same rows with a number of their own in the column ``ROW``, whatever ids they have.

    A row of a file keeps its place there: the number is that of the file, in
    the order of their names, and of the row in it.  Other rows are stored
    first, so that they keep the numbers they get.
    """
    try:
        files = rows.select(F.col("_metadata.file_path").alias("_file")).distinct()
    except AnalysisException:  # no files behind these rows
        return stored(rows.withColumn(ROW, F.monotonically_increasing_id()), label)
    order = [(r[0], n << FILE_SHIFT) for n, r in enumerate(files.orderBy("_file").collect())]  # one a file
    starts = rows.sparkSession.createDataFrame(order, "_file string, _start long")
    placed = rows.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_place"))
    return placed.join(F.broadcast(starts), "_file").select(*rows.columns, (F.col("_start") + F.col("_place")).alias(ROW))


def broadcast_if_small(table: DataFrame, most_rows: int = BROADCAST_ROWS, rows: Column | None = None) -> DataFrame:
    """A stored table of narrow rows, marked for broadcast if it has few; a larger one is joined by shuffle.

    ``rows`` tells for how many rows each one counts, where it holds a list.
    """
    size = table.count() if rows is None else table.agg(F.sum(rows)).first()[0] or 0
    return F.broadcast(table) if size <= most_rows else table
