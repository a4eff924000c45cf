"""Landing folders: the CSV files waiting to be loaded, as Spark DataFrames.

A landing folder is described by two DataFrames:

* files: ``file_path, folder, file_name, modified_at, size_bytes``, one row
  per file;
* lines: ``file_path, line_number, line``, the raw text of every line of
  every file (1-based, without its line feed).

``read_landing_folder`` builds both from real files with one distributed
scan; the parsing functions below only need the lines, so the same code
runs whether the lines come from files or from a stored table.
Line 1 of a file is its header; lines that are empty once one trailing
carriage return is dropped carry no data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from ..functions import csvtext as T
from ..operators.joins import join_small
from ..schemas import FOLDER_FIELDS, expected_header


def plain_path(path: Column) -> Column:
    """A path from file metadata, where blanks and signs are URL-encoded, as the file is named."""
    return F.url_decode(F.regexp_replace(path, r"\+", "%2B"))


def read_landing_folder(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Files and lines of every file below ``root``, whose first-level folders are the entities.

    The file listing comes from the ``binaryFile`` source with only its
    metadata columns selected, so no content is read.  Spark's file
    sources skip zero-length files; such a file holds no line, so it is
    simply never listed or loaded.  Lines come from reading each file whole (``wholetext``)
    and splitting it in the same task, so line numbers are exact without
    any sort.  Landing files are small CSV drops; a very large file is one
    task here, and loads that need no line numbers can read such files
    splittably with ``streaming.file_stream.read_landing_rows``.
    """
    root_path = root.rstrip("/").split("://")[-1]
    relative = F.regexp_replace(F.col("file_path"), r"^.*?" + _regex_escape(root_path) + "/", "")
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select(
            F.col("path").alias("file_path"),
            F.col("modificationTime").alias("modified_at"),
            F.col("length").alias("size_bytes"),
        )
    )
    files = listing.select(
        "file_path",
        F.split(relative, "/").getItem(0).alias("folder"),
        F.element_at(F.split("file_path", "/"), -1).alias("file_name"),
        "modified_at",
        F.col("size_bytes").cast("bigint"),
    )
    raw = (
        spark.read.format("text")
        .option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select(plain_path(F.col("_metadata.file_path")).alias("file_path"), "value")
    )
    # A final line feed ends the last line rather than starting an empty one.
    text = F.regexp_replace(F.col("value"), "\n$", "")
    lines = raw.select(
        "file_path",
        F.when(F.col("value") == "", F.array().cast("array<string>"))
        .otherwise(F.split(text, "\n", -1))
        .alias("lines"),
    ).select("file_path", F.posexplode("lines").alias("pos", "line"))
    lines = lines.select("file_path", (F.col("pos") + 1).cast("int").alias("line_number"), "line")
    return files, lines


def _regex_escape(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?{}[]\|()" else ch for ch in text)


def is_data_line() -> Column:
    """True for lines after the header that hold something once a trailing CR is dropped."""
    return (F.col("line_number") > 1) & (T.strip_line_end(F.col("line")) != "")


def data_lines(lines: DataFrame) -> DataFrame:
    """The data lines, without a trailing CR."""
    return lines.filter(is_data_line()).withColumn("line", T.strip_line_end(F.col("line")))


def tokenize(lines: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``_f``, the fields of each line.

    The fields pass through a one-row ``inline``: filters that
    a later step pushes down stop at that Generate node, so a line is split
    once instead of once per predicate that reads a field.
    """
    fields = F.struct(T.split_fields(F.col("line")).alias("_f"))
    return lines.select(*keep, F.inline(F.array(fields)))


def parse_lines(lines: DataFrame, fields: list[tuple[str, DataType]], keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed rows of the data lines, fields bound by position.

    Output: ``file_path, line_number``, any ``keep`` columns of the lines,
    and one column per field.  Bad or missing values are NULL; every data
    line gives exactly one row.
    """
    tokens = tokenize(data_lines(lines), ["file_path", "line_number", *keep])
    return tokens.select(
        "file_path",
        "line_number",
        *keep,
        *[
            T.typed_field(F.get("_f", F.lit(i)), dtype).alias(name)
            for i, (name, dtype) in enumerate(fields)
        ],
    )


def parse_folder(files: DataFrame, lines: DataFrame, folder: str) -> DataFrame:
    """Typed rows of every file of one landing folder, any extension."""
    paths = files.filter(F.col("folder") == folder).select("file_path")
    return parse_lines(lines_of(lines, paths), FOLDER_FIELDS[folder])


def lines_of(
    lines: DataFrame, files: DataFrame, how: str = "left_semi", file_count: int | None = None
) -> DataFrame:
    """Lines of the given files (``files`` has ``file_path`` and any file columns to attach).

    The file list is metadata; it is broadcast when its counted size allows,
    so lines are never shuffled by file and a very large file cannot
    overload one task.
    """
    return join_small(lines, files, "file_path", how, ["file_path", "line_number"], small_rows=file_count)


def header_check(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Whether each file's first line names the folder's columns in order.

    One leading byte-order mark and one trailing carriage return are
    ignored; case and spaces matter.  Files without lines give nothing.
    """
    headers = lines.filter(F.col("line_number") == 1).select(
        "file_path", T.strip_byte_order_mark(T.strip_line_end(F.col("line"))).alias("header")
    )
    expected = F.create_map(
        *[x for folder in FOLDER_FIELDS for x in (F.lit(folder), F.lit(expected_header(folder)))]
    )
    joined = headers.join(files.select("file_path", "folder"), "file_path")
    return joined.select(
        "file_path",
        "folder",
        F.coalesce(F.col("header") == expected[F.col("folder")], F.lit(False)).alias("header_ok"),
    )


def malformed_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Data lines with the wrong number of fields or a value unreadable as its column's type.

    One pass over the lines: each line is split once, and the folder picks which positions and types are checked.
    """
    with_folder = lines_of(data_lines(lines), files.select("file_path", "folder"), "inner")
    tokens = tokenize(with_folder, ["file_path", "line_number", "folder"]).withColumn("field_count", F.size("_f"))
    expected_width = F.lit(None).cast("int")
    any_bad = F.lit(None).cast("boolean")
    for folder, fields in FOLDER_FIELDS.items():
        bad = F.lit(False)
        for i, (_, dtype) in enumerate(fields):
            bad = bad | F.coalesce(T.bad_value(F.get("_f", F.lit(i)), dtype), F.lit(False))
        is_folder = F.col("folder") == folder
        expected_width = F.when(is_folder, F.lit(len(fields))).otherwise(expected_width)
        any_bad = F.when(is_folder, bad).otherwise(any_bad)
    reason = F.when(F.col("field_count") != expected_width, "field_count").when(any_bad, "bad_value")
    checked = tokens.select("file_path", "line_number", "folder", "field_count", reason.alias("reason"))
    return checked.filter(F.col("reason").isNotNull())
