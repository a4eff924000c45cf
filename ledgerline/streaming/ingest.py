"""Incremental, rate-limited loads of landing files into the raw (bronze) tables.

Each load (a *flow*) owns a folder of landing files and a commit log of
the files it has taken.  A run lists the files the log does not hold,
takes them oldest first in micro-batches of at most ``max_files``.  The rows
of a batch, stamped with lineage (the file's path and the batch's load time),
go to a folder of their own.  Consecutive batches are written in one step, as
many as hold ``STEP_BYTES`` of text, so that the number of Spark jobs does not
grow with the number of files; one write to the log then records the folders
together with the files of the step.  The raw table is what the recorded
folders hold, so a batch counts whole or not at all: rows of a load that
stopped halfway are never read, and the next run takes their files again.

Nothing is deduplicated, validated or normalised: loads keep every line.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType
from pyspark.sql.window import Window

from ..operators.ranking import consecutive_positions
from ..schemas import FOLDER_FIELDS, LINEAGE, names, struct
from ..sources.landing import is_data_line, lines_of, parse_lines

# Files admitted to one micro-batch.
MAX_FILES_PER_BATCH = 50
# Landing bytes per written raw-table file: a batch is written as
# ceil(bytes / this) files at most, so small batches do not leave many tiny files.
TARGET_FILE_BYTES = 128 * 1024 * 1024
# Landing bytes of the batches written in one step: a load that stops loses one step's work at most.
STEP_BYTES = 1024 * 1024 * 1024
# A batch counts as so many bytes at least, which bounds the folders that a step writes.
LEAST_BATCH_BYTES = 1024 * 1024


def output_files(landing_bytes: int | None) -> int:
    """Number of files to write for a batch of ``landing_bytes`` of CSV text."""
    return max(1, -(-int(landing_bytes or 0) // TARGET_FILE_BYTES))


def step_starts(batch_bytes: list[int | None]) -> list[int]:
    """The first batch of each step, for batches of ``batch_bytes`` landing bytes in their order."""
    starts, size = [], STEP_BYTES
    for index, landing_bytes in enumerate(batch_bytes):
        if size >= STEP_BYTES:
            starts.append(index)
            size = 0
        size += max(int(landing_bytes or 0), LEAST_BATCH_BYTES)
    return starts


@dataclass(frozen=True)
class Flow:
    """A named load from one landing folder into one raw table."""

    name: str
    folder: str
    target: str
    name_suffix: str | None = None  # exact-case file name ending, or any file

    @property
    def fields(self):
        return FOLDER_FIELDS[self.folder]

    @property
    def schema(self) -> StructType:
        return struct(self.fields + LINEAGE)


CUSTOMERS_FLOW = Flow("customers_incr_flow", "customers", "customers_bronze", ".csv")
LOANS_FLOW = Flow("loans_incr_flow", "loans", "loans_bronze")
DEPOSITS_FLOW = Flow("deposit_incr_flow", "deposits", "deposits_bronze")
FLOWS = (CUSTOMERS_FLOW, LOANS_FLOW, DEPOSITS_FLOW)

COMMIT_LOG_SCHEMA = StructType(
    [
        StructField("flow", StringType(), False),
        StructField("file_path", StringType(), False),
        StructField("committed_at", TimestampType(), False),
    ]
)
# The folder, or pattern of folders, with the rows of the files recorded together; NULL if they are kept elsewhere or there are none.
ROWS_PATH = StructField("rows_path", StringType())


def eligible_files(files: DataFrame, flow: Flow) -> DataFrame:
    """Files of the flow's folder that the flow may take."""
    mine = files.filter(F.col("folder") == flow.folder)
    if flow.name_suffix:
        mine = mine.filter(F.col("file_name").endswith(flow.name_suffix))
    return mine


def waiting_files(files: DataFrame, committed: DataFrame, flow: Flow) -> DataFrame:
    """Eligible files the flow's commit log does not record, whatever their time or size."""
    done = committed.filter(F.col("flow") == flow.name).select("file_path")
    return eligible_files(files, flow).join(done, "file_path", "left_anti")


def all_waiting_files(files: DataFrame, committed: DataFrame, flows=FLOWS) -> DataFrame:
    """``flow, file_path`` of every file each flow must still take."""
    parts = [waiting_files(files, committed, f).select(F.lit(f.name).alias("flow"), "file_path") for f in flows]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def plan_batches(waiting: DataFrame, path: str, max_files: int = MAX_FILES_PER_BATCH) -> DataFrame:
    """Number the waiting files oldest first and cut them into batches of ``max_files``.

    Positions are computed across partitions (``consecutive_positions``),
    stored at ``path``, so no single task has to order the whole listing.
    """
    files = waiting.select("file_path", "modified_at", "size_bytes")
    positioned = consecutive_positions(files, [F.col("modified_at").asc(), F.col("file_path").asc()], path)
    return positioned.select(
        "file_path",
        "modified_at",
        "size_bytes",
        F.floor(F.col("position") / F.lit(max_files)).cast("bigint").alias("batch_index"),
    )


def with_lineage(parsed: DataFrame, flow: Flow, clock=None, keep: tuple[str, ...] = ()) -> DataFrame:
    """The flow's columns in table order plus the source file, load time and any ``keep`` columns."""
    stamp = F.current_timestamp() if clock is None else F.lit(clock).cast("timestamp")
    return parsed.select(
        *names(flow.fields),
        F.col("file_path").alias("source_file"),
        stamp.alias("ingestion_timestamp"),
        *keep,
    )


def pending_rows(files: DataFrame, lines: DataFrame, committed: DataFrame, flow: Flow) -> DataFrame:
    """All rows the flow would append now, lazily: parsed lines of its waiting files."""
    waiting = waiting_files(files, committed, flow).select("file_path")
    return with_lineage(parse_lines(lines_of(lines, waiting), flow.fields), flow)


class CommitLog:
    """Append-only record, stored at ``path``, of the files each flow has committed and where their rows are."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def create(self, initial: DataFrame | None = None) -> "CommitLog":
        rows = initial if initial is not None else self.spark.createDataFrame([], COMMIT_LOG_SCHEMA)
        rows.select("flow", "file_path", "committed_at").write.mode("append").parquet(self.path)
        return self

    def exists(self) -> bool:
        try:
            return bool(self.read().columns)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return False

    def read(self) -> DataFrame:
        return self.spark.read.schema(StructType([*COMMIT_LOG_SCHEMA, ROWS_PATH])).parquet(self.path)

    def record_files(self, flow: Flow, files: DataFrame, clock: dt.datetime | Column, rows_path: str | None = None) -> None:
        """Record the ``file_path`` values of ``files``, straight from Spark, in one file: all or none.

        ``clock`` is their load time, or a column of ``files`` that tells it.
        """
        rows = files.select(
            F.lit(flow.name).alias("flow"),
            "file_path",
            F.lit(clock).cast("timestamp").alias("committed_at"),
            F.lit(rows_path).cast("string").alias("rows_path"),
        )
        rows.coalesce(1).write.mode("append").parquet(self.path)

    def locations(self, flow: Flow, *others: str) -> list[str]:
        """Where the flow's raw table lies: the folders of all recorded steps, and ``others`` (an earlier snapshot)."""
        recorded = self.read().filter((F.col("flow") == flow.name) & F.col("rows_path").isNotNull())
        return [*others, *sorted(r.rows_path for r in recorded.select("rows_path").distinct().collect())]  # one a step

    def rows(self, flow: Flow, *others: str) -> DataFrame:
        """The flow's raw table: the rows at its ``locations``."""
        locations = self.locations(flow, *others)
        if not locations:
            return self.spark.createDataFrame([], flow.schema)
        return self.spark.read.schema(flow.schema).parquet(*locations)


@dataclass
class LoadReport:
    flow: str
    batches: int = 0
    files: int = 0


def run_load(
    spark: SparkSession,
    files: DataFrame,
    lines: DataFrame,
    log: CommitLog,
    flow: Flow,
    target_path: str,
    max_files: int = MAX_FILES_PER_BATCH,
    max_batches: int | None = None,
) -> LoadReport:
    """Drain the flow's waiting files into folders below ``target_path``, then stop.

    The waiting files are planned into batches once, and their lines are set
    apart by step in one pass.  Then each step, oldest batches first, is parsed
    into a folder for each batch, in files of about ``TARGET_FILE_BYTES``, and
    recorded before the next one starts, so a stop loses one step's work.
    ``max_batches`` stops after that many batches; the next run plans again
    from the commit log.  ``log.rows(flow)`` reads the table.
    """
    report = LoadReport(flow.name)
    folder = f"{target_path.rstrip('/')}/load-{uuid.uuid4().hex}"
    plan = plan_batches(waiting_files(files, log.read(), flow), f"{folder}/positions", max_files)
    if max_batches is not None:
        plan = plan.filter(F.col("batch_index") < max_batches)
    size = F.coalesce(F.sum("size_bytes").over(Window.partitionBy("batch_index")), F.lit(0))
    # Stored once, so each later use reads the plan instead of deriving the positions again.
    plan.select("file_path", "batch_index", size.alias("batch_bytes")).write.parquet(f"{folder}/plan")
    plan = spark.read.parquet(f"{folder}/plan")
    batches = plan.groupBy("batch_index", "batch_bytes").count().orderBy("batch_index").collect()  # one row a batch
    report.files = sum(batch["count"] for batch in batches)
    if report.files == 0:
        return report
    starts = step_starts([batch.batch_bytes for batch in batches])
    step = F.size(F.filter(F.array(*map(F.lit, starts)), lambda start: start <= F.col("batch_index"))) - 1
    plan = plan.withColumn("step", step)
    taken = lines_of(lines.filter(is_data_line()), plan, "inner", report.files)
    taken.select(*lines.columns, "batch_index", "batch_bytes", "step").write.partitionBy("step").parquet(f"{folder}/lines")
    planned = [StructField("batch_index", LongType()), StructField("batch_bytes", LongType()), StructField("step", IntegerType())]
    staged = spark.read.schema(StructType([*lines.schema, *planned])).parquet(f"{folder}/lines")
    # A batch goes to as many tasks as it gives files, not to a file in every task.
    parts = F.greatest(F.lit(1), F.ceil(F.col("batch_bytes") / TARGET_FILE_BYTES))
    part = F.pmod(F.xxhash64("file_path", "line_number"), parts)
    for index, start in enumerate(starts):
        # A later batch has a later load time, by which newer versions of a record are told from older ones.
        now = F.lit(dt.datetime.now(dt.timezone.utc))
        clock = F.timestamp_add("MICROSECOND", F.col("batch_index") - start, now)
        apart = staged.filter(F.col("step") == index).repartition("batch_index", part)
        rows = with_lineage(parse_lines(apart, flow.fields, ("batch_index",)), flow, clock, ("batch_index",))
        written = Observation()
        rows.observe(written, F.count(F.lit(1)).alias("rows")).write.partitionBy("batch_index").parquet(f"{folder}/rows-{index}")
        rows_path = f"{folder}/rows-{index}/batch_index=*" if written.get["rows"] else None
        log.record_files(flow, plan.filter(F.col("step") == index), clock, rows_path)
    report.batches = len(batches)
    return report
