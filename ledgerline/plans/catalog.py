"""Named datasets: temporary views, stored tables and atomically replaced reports.

A report is stored as an immutable versioned Parquet table, and its public
name is a view repointed to the newest version in one catalog operation.
Readers therefore see the previous or the new contents, never a mix, and a
refresh that fails while writing leaves the previous version in place.
(With a transactional table format the same guarantee is one
``CREATE OR REPLACE TABLE``; the format is a parameter.)
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import storage_root


def qualified(database: str | None, name: str, catalog: str | None = None) -> str:
    parts = [p for p in (catalog, database, name) if p]
    return ".".join(f"`{p}`" for p in parts)


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create ``database`` if missing, by default under the session's storage folder.

    An explicit location keeps managed files out of whatever working
    directory the session happens to run in.
    """
    where = location or f"{storage_root(spark)}/databases/{database}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{where}'")


def table_scan(
    spark: SparkSession, name: str, database: str | None = None, catalog: str | None = None
) -> DataFrame:
    """Every row of a stored table or view, resolved in the given catalog and database."""
    return spark.table(qualified(database, name, catalog))


def register_parquet_tables(
    spark: SparkSession, tables_dir: str, names: list[str], database: str
) -> None:
    """Name ``{tables_dir}/{name}.parquet`` in ``database``; a name used before then stands for this folder."""
    ensure_database(spark, database)
    for name in names:
        spark.sql(
            f"CREATE OR REPLACE VIEW {qualified(database, name)} AS SELECT * FROM parquet.`{tables_dir.rstrip('/')}/{name}.parquet`"
        )


def name_files(spark: SparkSession, name: str, database: str, schema: StructType, paths: list[str]) -> DataFrame:
    """Name the Parquet rows at ``paths``, which stay where they are, as one table; a later call renames it whole.

    Batches of one load, folders beside each other, are read as one.
    """
    columns = ", ".join(f"`{c}`" for c in schema.names)
    together: dict[str, list[str]] = {}
    for path in paths:
        folder, _, last = path.rpartition("/")
        together.setdefault(folder, []).append(last)
    sources = [f"{folder}/{lasts[0] if len(lasts) == 1 else '{' + ','.join(lasts) + '}'}" for folder, lasts in together.items()]
    rows = [f"SELECT {columns} FROM parquet.`{source}`" for source in sources]
    nothing = ", ".join(f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`" for field in schema)
    spark.sql(f"CREATE OR REPLACE VIEW {qualified(database, name)} AS " + (" UNION ALL ".join(rows) or f"SELECT {nothing} WHERE false"))
    return spark.table(qualified(database, name))


def published_version(spark: SparkSession, database: str, name: str) -> str | None:
    """The stored version that the report ``name`` stands for now, to be read with ``spark.sql``; None if there is none."""
    if not spark.catalog.tableExists(f"{database}.{name}"):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified(database, name)}").filter("col_name = 'View Text'").collect()
    return rows[0].data_type if rows else None


def temporary_view(df: DataFrame, name: str) -> DataFrame:
    """Name a query for later steps of this session without storing anything."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(f"`{name}`")


def replace_report(
    df: DataFrame,
    name: str,
    database: str,
    location: str,
    fmt: str = "parquet",
) -> DataFrame:
    """Store ``df`` as the new contents of report ``name``, replacing the old ones whole.

    The rows are first written as a new version table under ``location``;
    only after that write has committed is the view ``database.name``
    repointed to it.
    """
    spark = df.sparkSession
    version = f"{name}__v{uuid.uuid4().hex[:12]}"
    path = f"{location.rstrip('/')}/{name}/{version}"
    df.write.format(fmt).mode("errorifexists").option("path", path).saveAsTable(
        qualified(database, version)
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {qualified(database, name)} AS SELECT * FROM {qualified(database, version)}"
    )
    return spark.table(qualified(database, name))


def append_rows(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append rows to a stored, append-only table at ``path``."""
    df.write.format(fmt).mode("append").save(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files with a header line, losing nothing.

    Text with commas, quotes or line breaks is quoted, NULL is an empty
    field and an empty text is ``""``; timestamps keep all six fraction
    digits and their UTC offset; doubles keep every digit.
    """
    (
        df.write.mode("errorifexists")
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read CSV files written by ``write_csv`` back with ``schema``.

    An unquoted empty field is NULL and a quoted one (``""``) the empty
    text: the reader's own NULL marker is set to a string of control
    characters that the writer never emits, so only the unquoted empty
    field maps to it.
    """
    return (
        spark.read.schema(schema)
        .option("nullValue", CSV_READ_NULL_MARKER)
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("multiLine", "true")
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"
# The reader maps only unquoted empty fields to this marker, then to NULL; the writer never emits it.
CSV_READ_NULL_MARKER = "\u0000\u0001ledgerline-null\u0001\u0000"


def _content(rows: DataFrame) -> tuple:
    """Equal for equal rows, in any order."""
    return tuple(rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).first())


def update_table(
    incoming: DataFrame,
    extend: Callable[[DataFrame, DataFrame], DataFrame],
    first: Callable[[DataFrame], DataFrame],
    name: str,
    database: str,
    location: str,
    fmt: str = "parquet",
) -> DataFrame:
    """Bring the stored table ``database.name`` up to date with ``incoming`` rows and read it back.

    ``extend(stored, incoming)`` gives its new contents, ``first(incoming)``
    those of a table that does not exist yet.  They replace the old ones whole
    through ``replace_report``, so readers never see half an update.  If
    nothing changes, nothing is written.
    """
    spark = incoming.sparkSession
    if not spark.catalog.tableExists(f"{database}.{name}"):
        return replace_report(first(incoming), name, database, location, fmt)
    stored = spark.table(qualified(database, name))
    updated = extend(stored, incoming).select(*stored.columns)
    if _content(updated) == _content(stored):
        return stored
    return replace_report(updated, name, database, location, fmt)


def upsert_current_state(
    incoming: DataFrame,
    merge: Callable[[DataFrame], DataFrame],
    name: str,
    database: str,
    location: str,
    fmt: str = "parquet",
) -> DataFrame:
    """Merge ``incoming`` rows into the stored current-state table ``database.name``.

    ``merge`` picks one row per key from the stored rows plus the incoming
    ones (for example ``current_state.loan_merge``).
    """
    return update_table(incoming, lambda stored, rows: merge(stored.unionByName(rows)), merge, name, database, location, fmt)
