"""Current-state tables: one row per id, the most recently loaded version wins.

The versions of an id are ranked by the order given, then by all other
columns, so that reruns agree.  Spark keeps only the first version of each id
in every task before it shuffles them, so an id with very many versions does
not burden one task.  NULLs rank last.  Merging the same rows again, or in
several steps in load order, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def latest_version(rows: DataFrame, key: str, order: list[Column | str]) -> DataFrame:
    """One row per non-NULL ``key``: the row that is greatest by ``order``, then by its values."""
    first_by = [F.col(c) if isinstance(c, str) else c for c in order] + [F.col(c) for c in rows.columns]
    newest_first = Window.partitionBy(key).orderBy(*(c.desc() for c in first_by))
    ranked = rows.filter(F.col(key).isNotNull()).withColumn("_rank", F.row_number().over(newest_first))
    return ranked.filter("_rank = 1").drop("_rank")


def customer_merge(customers: DataFrame) -> DataFrame:
    """Latest ingestion wins, then the latest update."""
    return latest_version(customers, "customer_id", ["ingestion_timestamp", "updated_at"])


def loan_merge(loans: DataFrame) -> DataFrame:
    """Latest ingestion wins, then the latest creation time."""
    return latest_version(loans, "loan_id", ["ingestion_timestamp", "created_at"])


def deposit_merge(deposits: DataFrame) -> DataFrame:
    """Latest ingestion wins, then the latest creation time."""
    return latest_version(deposits, "deposit_id", ["ingestion_timestamp", "created_at"])


def upsert_loans(current: DataFrame, landed: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """Merge newly landed loan versions into the current loans, newer replacing older.

    ``current`` holds loan rows with their lineage; ``landed`` holds parsed
    landing rows with ``source_file``, ``modified_at`` (the file's arrival)
    and ``line_number``; they are stamped with ``loaded_at``, else the time now.  Every landed version beats every current one;
    among landed versions a later file wins, then a later line.  NULL-id
    rows are neither merged nor returned.
    """
    old = current.select(
        *current.columns,
        F.lit(0).alias("_tier"),
        F.col("ingestion_timestamp").alias("_t"),
        F.unix_micros(F.col("created_at")).alias("_s"),
    )
    if "ingestion_timestamp" in current.columns:
        landed = landed.withColumn("ingestion_timestamp", F.current_timestamp() if loaded_at is None else loaded_at)
    new = landed.select(
        *current.columns,
        F.lit(1).alias("_tier"),
        F.col("modified_at").alias("_t"),
        F.col("line_number").cast("bigint").alias("_s"),
    )
    merged = latest_version(old.unionByName(new), "loan_id", ["_tier", "_t", "_s"])
    return merged.select(*current.columns)
