"""Structured Streaming loads straight from landing folders.

The stream reads each new landing file whole (``wholetext``), oldest
modification time first, at most ``max_files`` files per micro-batch, and
drains what is waiting before it stops (``availableNow``).  Its checkpoint
is the flow's record of the files it has seen; the commit log is the
flow's record of the files it has committed, shared with the table-driven
loads in ``ingest``.  Each micro-batch, in ``foreachBatch``:

1. drops files the commit log already records for the flow (files taken by
   an earlier deployment, or a batch replayed after a failure);
2. splits the files into numbered lines and parses them with the same
   expressions as every other load;
3. writes the rows, stamped with the file path and the batch's clock
   time, to a folder of their own;
4. records the folder and the batch's files together in the commit log.

Only recorded folders belong to the raw table, so a batch replayed after a
stop before step 4 is written anew and counts once.
"""

from __future__ import annotations

import datetime as dt
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.csvtext import CSV_OPTIONS, typed_field
from ..sources.landing import parse_lines, plain_path
from .ingest import MAX_FILES_PER_BATCH, CommitLog, Flow, output_files, with_lineage


# Spark skips files much older than the newest it has seen; a late file must load whatever its date.
ANY_AGE = "36500d"


def landing_file_stream(
    spark: SparkSession,
    folder_path: str,
    flow: Flow,
    max_files: int = MAX_FILES_PER_BATCH,
    source_options: dict[str, str] | None = None,
) -> DataFrame:
    """A stream of whole landing files of one folder: ``file_path, modified_at, size_bytes, value``.

    ``source_options`` pass through to the file source, for example
    ``cleanSource``/``sourceArchiveDir`` to move taken files out of a large
    landing folder so that each trigger lists fewer files.
    """
    reader = (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", str(max_files))
        .option("maxFileAge", ANY_AGE)
    )
    if flow.name_suffix:
        reader = reader.option("pathGlobFilter", "*" + flow.name_suffix)
    for key, value in (source_options or {}).items():
        reader = reader.option(key, value)
    return reader.load(folder_path).select(
        plain_path(F.col("_metadata.file_path")).alias("file_path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("_metadata.file_size").alias("size_bytes"),
        "value",
    )


def file_lines(files: DataFrame) -> DataFrame:
    """Numbered lines of whole files; a final line feed ends the last line."""
    text = F.regexp_replace(F.col("value"), "\n$", "")
    arr = F.when(F.col("value") == "", F.array().cast("array<string>")).otherwise(F.split(text, "\n", -1))
    exploded = files.select("file_path", F.posexplode(arr).alias("pos", "line"))
    return exploded.select("file_path", (F.col("pos") + 1).cast("int").alias("line_number"), "line")


def _path_part(location: str) -> str:
    # Listings may spell a local URI as file:/ or file:///; compare paths alone.
    if location.startswith("file:"):
        return urlparse(location).path.rstrip("/")
    return location.rstrip("/")


def canonical_path(local_root: str | None, canonical_root: str | None):
    """Map a path under ``local_root`` to the same path under ``canonical_root``."""

    def convert(path_col):
        if not local_root or not canonical_root:
            return path_col
        local = _path_part(local_root)
        return F.concat(F.lit(canonical_root.rstrip("/")), F.substring_index(path_col, local, -1))

    return convert


def run_file_flow(
    spark: SparkSession,
    folder_path: str,
    flow: Flow,
    target_path: str,
    checkpoint: str,
    log: CommitLog,
    max_files: int = MAX_FILES_PER_BATCH,
    local_root: str | None = None,
    canonical_root: str | None = None,
    processing_time: str | None = None,
    source_options: dict[str, str] | None = None,
):
    """Drain the folder's new files into folders below ``target_path``, then stop.

    ``log.rows(flow)`` reads the raw table that they make up.
    Paths below ``local_root`` are recorded as the same paths below
    ``canonical_root``, for folders reached through a mount point.  With
    ``processing_time`` (for example ``"5 minutes"``) the stream instead
    keeps running, checking the folder at that interval, and the running
    query is returned.
    """
    to_canonical = canonical_path(local_root, canonical_root)

    def process(batch: DataFrame, batch_id: int) -> None:
        clock = dt.datetime.now(dt.timezone.utc)
        files = batch.withColumn("file_path", to_canonical(F.col("file_path"))).persist()
        try:
            committed = log.read().filter(F.col("flow") == flow.name).select("file_path")
            fresh = files.join(committed, "file_path", "left_anti")
            taken = fresh.select("size_bytes").collect()
            if not taken:
                return
            rows = with_lineage(parse_lines(file_lines(fresh), flow.fields), flow, clock)
            rows_path = f"{target_path.rstrip('/')}/batch-{uuid.uuid4().hex}"
            rows.coalesce(output_files(sum(r.size_bytes for r in taken))).write.parquet(rows_path)
            log.record_files(flow, fresh, clock, rows_path)
        finally:
            files.unpersist()

    query = (
        landing_file_stream(spark, folder_path, flow, max_files, source_options)
        .writeStream.queryName(f"{flow.name}_{abs(hash(checkpoint)) % 10**8}")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(process)
    )
    if processing_time:
        return query.trigger(processingTime=processing_time).start()
    running = query.trigger(availableNow=True).start()
    running.awaitTermination()
    return None


def landing_rows_stream(
    spark: SparkSession,
    folder_path: str,
    flow: Flow,
    max_files: int = MAX_FILES_PER_BATCH,
    source_options: dict[str, str] | None = None,
    splittable: bool = False,
) -> DataFrame:
    """A streaming DataFrame of the flow's typed rows with lineage, parsed inside the stream.

    Every step (splitting files into lines, tokenizing, typing, stamping)
    is a per-row expression, so the result can feed any append sink; the
    stream's checkpoint is then the only record of taken files.

    By default each file is read whole, which keeps the exact line rules
    but makes one file one task (and at most 2 GB).  ``splittable=True``
    reads files with Spark's CSV source instead, which splits a large file
    across tasks and skips each file's header; it differs only in that a
    line of nothing but spaces is dropped rather than kept as a row of
    NULLs, and a file starting with a blank line has its next line taken
    as the header.
    """
    if splittable:
        raw = _csv_reader(spark.readStream, flow, max_files, source_options).load(folder_path)
        return with_lineage(typed_csv_rows(raw, flow), flow)
    files = landing_file_stream(spark, folder_path, flow, max_files, source_options)
    return with_lineage(parse_lines(file_lines(files), flow.fields), flow)


def _csv_reader(reader, flow: Flow, max_files: int | None, source_options: dict[str, str] | None):
    ddl = ", ".join(f"f{i} STRING" for i in range(len(flow.fields)))
    reader = reader.format("csv").schema(ddl).option("header", "true").option("recursiveFileLookup", "true")
    for key, value in {**CSV_OPTIONS, **(source_options or {})}.items():
        reader = reader.option(key, value)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files)).option("maxFileAge", ANY_AGE)
    if flow.name_suffix:
        reader = reader.option("pathGlobFilter", "*" + flow.name_suffix)
    return reader


def typed_csv_rows(raw: DataFrame, flow: Flow) -> DataFrame:
    """``file_path`` and the flow's typed fields from text columns ``f0 ..`` of a CSV read."""
    return raw.select(
        plain_path(F.col("_metadata.file_path")).alias("file_path"),
        *[typed_field(F.col(f"f{i}"), dtype).alias(name) for i, (name, dtype) in enumerate(flow.fields)],
    )


def read_landing_rows(spark: SparkSession, folder_path: str, flow: Flow) -> DataFrame:
    """Batch read of a landing folder's typed rows with Spark's splittable CSV source (see above)."""
    return typed_csv_rows(_csv_reader(spark.read, flow, None, None).load(folder_path), flow)


def append_to_table(
    stream: DataFrame,
    table: str,
    checkpoint: str,
    path: str | None = None,
    fmt: str = "parquet",
    processing_time: str | None = None,
):
    """Append a stream to catalog table ``table``, creating it first if it does not exist.

    Drains what is waiting and stops (``availableNow``) unless
    ``processing_time`` is given, in which case the running query is returned.
    """
    spark = stream.sparkSession
    if not spark.catalog.tableExists(table):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in stream.schema.fields)
        where = f" LOCATION '{path}'" if path else ""
        spark.sql(f"CREATE TABLE {table} ({columns}) USING {fmt}{where}")
    writer = stream.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    if processing_time:
        return writer.trigger(processingTime=processing_time).toTable(table)
    query = writer.trigger(availableNow=True).toTable(table)
    query.awaitTermination()
    return None
