"""Repair of raw tables: files whose rows are missing, incomplete or doubled although recorded as loaded.

Raw tables are append-only and large, so a repair does not rewrite them.  It
stores the right rows of the damaged files once, and then records those files
with one write.  From then on the table has these rows for them in place of
its own.  Before that write nothing has changed, so each file is repaired
whole or not at all, and a repair that stopped halfway is simply run again.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import join_small
from ..sources.landing import is_data_line, lines_of, parse_lines
from .ingest import CommitLog, Flow, eligible_files, with_lineage

#: What can be wrong with a recorded file; all of these are repaired.
DAMAGED = ("missing", "partial", "excess")


def file_states(files: DataFrame, lines: DataFrame, committed: DataFrame, raw: DataFrame, flow: Flow) -> DataFrame:
    """``file_path, recorded, expected_rows, loaded_rows, status`` of every file that the flow or its table knows.

    ``expected_rows`` are the file's data lines, NULL if the landing folder no
    longer has it.  Rows and lines are counted per file first, so that the
    counts, not the tables, are brought together.
    """
    one = lambda column: F.lit(1).cast("bigint").alias(column)
    none = lambda column: F.lit(None).cast("bigint").alias(column)
    recorded = committed.filter(F.col("flow") == flow.name).select("file_path", one("recorded"), none("listed"), none("lines"), none("rows"), none("may_take"))
    loaded = raw.groupBy(F.col("source_file").alias("file_path")).agg(F.count(F.lit(1)).alias("rows"))
    loaded = loaded.select("file_path", none("recorded"), none("listed"), none("lines"), "rows", none("may_take"))
    data = lines.filter(is_data_line()).groupBy("file_path").agg(F.count(F.lit(1)).alias("lines"))
    data = data.select("file_path", none("recorded"), none("listed"), "lines", none("rows"), none("may_take"))
    listed = files.select("file_path", none("recorded"), one("listed"), none("lines"), none("rows"), none("may_take"))
    may_take = eligible_files(files, flow).select("file_path", none("recorded"), none("listed"), none("lines"), none("rows"), one("may_take"))
    known = recorded.unionByName(loaded).unionByName(data).unionByName(listed).unionByName(may_take).groupBy("file_path").agg(
        *(F.max(c).alias(c) for c in ("recorded", "listed", "lines", "rows", "may_take"))
    )
    states = known.filter("recorded = 1 OR rows IS NOT NULL OR may_take = 1").select(
        "file_path",
        F.col("recorded").isNotNull().alias("recorded"),
        F.when(F.col("listed") == 1, F.coalesce("lines", F.lit(0))).alias("expected_rows"),
        F.coalesce("rows", F.lit(0)).alias("loaded_rows"),
    )
    expected, found = F.col("expected_rows"), F.col("loaded_rows")
    status = (
        F.when(~F.col("recorded"), F.when(found == 0, "waiting").otherwise("unrecorded"))
        .when(expected.isNull(), "no_source")
        .when(expected == found, "complete")
        .when(found == 0, "missing")
        .when(found < expected, "partial")
        .otherwise("excess")
    )
    return states.withColumn("status", status)


class RepairedTable:
    """A flow's raw table as its repairs, kept at ``path``, leave it."""

    def __init__(self, spark: SparkSession, path: str, flow: Flow):
        self.path, self.flow = path.rstrip("/"), flow
        self.log = CommitLog(spark, f"{self.path}/repairs")
        if not self.log.exists():
            self.log.create()

    def rows(self, raw: DataFrame) -> DataFrame:
        """``raw`` with the rows of every repaired file replaced by those of its last repair."""
        repairs = self.log.read().filter(F.col("flow") == self.flow.name)
        last = repairs.groupBy("file_path").agg(F.max_by("rows_path", "committed_at").alias("rows_path"))
        count = last.count()
        if not count:
            return raw
        untouched = join_small(
            raw, last.select(F.col("file_path").alias("source_file")), "source_file", "left_anti", ["ingestion_timestamp", raw.columns[0]], small_rows=count
        )
        folders = sorted(r.rows_path for r in last.select("rows_path").distinct().collect() if r.rows_path)  # one a repair
        if not folders:
            return untouched.select(*raw.columns)
        stored = raw.sparkSession.read.schema(self.flow.schema).parquet(*folders).withColumn("_folder", F.regexp_extract("_metadata.file_path", "([^/]+)/[^/]+$", 1))
        current = last.select(F.col("file_path").alias("source_file"), F.regexp_extract("rows_path", "([^/]+)$", 1).alias("_folder"))
        return untouched.select(*raw.columns).unionByName(stored.join(current, ["source_file", "_folder"], "left_semi").select(*raw.columns))

    def repair(self, files: DataFrame, lines: DataFrame, committed: DataFrame, raw: DataFrame) -> DataFrame:
        """Put all damaged files right; returns the states found before, stored, so that they stay as they were."""
        run = f"{self.path}/{uuid.uuid4().hex}"
        file_states(files, lines, committed, self.rows(raw), self.flow).write.parquet(f"{run}-states")
        states = raw.sparkSession.read.parquet(f"{run}-states")
        damaged = states.filter(F.col("status").isin(*DAMAGED)).select("file_path")
        count = damaged.count()
        if count:
            clock = dt.datetime.now(dt.timezone.utc)
            right = parse_lines(lines_of(lines, damaged, "inner", count), self.flow.fields)
            with_lineage(right, self.flow, clock).write.parquet(f"{run}-rows")
            self.log.record_files(self.flow, damaged, clock, f"{run}-rows")
        return states
