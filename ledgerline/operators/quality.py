"""Data-quality checks over the raw tables: repeated ids and orphan products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import classify as C
from ..schemas import LINEAGE_COLUMNS
from ..session import new_run_folder


def _stored(ids: DataFrame, label: str) -> DataFrame:
    """A set of ids computed once; Spark then knows its size in bytes and picks the join by it."""
    path = new_run_folder(ids.sparkSession, label)
    ids.write.parquet(path)
    return ids.sparkSession.read.parquet(path)


def repeated_ids(table: DataFrame, key: str, entity: str) -> DataFrame:
    """Ids held by two or more rows, with their row and distinct-version counts.

    Only the id column is shuffled to find repeated ids.  Full rows are then
    grouped only for repeated ids, to count
    distinct versions (every column but the lineage, NULLs equal).
    """
    keyed = table.filter(F.col(key).isNotNull())
    counts = keyed.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    repeated = _stored(counts.filter("_n >= 2").select(key), f"repeated-{entity}-ids")
    version_cols = [c for c in table.columns if c not in LINEAGE_COLUMNS]
    versions = keyed.join(repeated, key, "left_semi").groupBy(*version_cols).agg(F.count(F.lit(1)).alias("n"))
    per_id = versions.groupBy(key).agg(
        F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("version_count")
    )
    return per_id.select(
        F.lit(entity).alias("entity"),
        F.col(key).cast("bigint").alias("record_id"),
        F.col("row_count").cast("bigint"),
        F.col("version_count").cast("bigint"),
    )


def duplicate_records(customers: DataFrame, loans: DataFrame, deposits: DataFrame) -> DataFrame:
    return (
        repeated_ids(customers, "customer_id", "customer")
        .unionByName(repeated_ids(loans, "loan_id", "loan"))
        .unionByName(repeated_ids(deposits, "deposit_id", "deposit"))
    )


def customer_standing(customers: DataFrame) -> DataFrame:
    """One row per known customer id: whether any of its rows is valid."""
    return (
        customers.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.max(C.valid_customer()).alias("has_valid_row"))
    )


def orphan_products(loans: DataFrame, deposits: DataFrame, customers: DataFrame) -> DataFrame:
    """Loan and deposit rows whose customer is missing or has no valid row.

    The customer check runs on the distinct customer ids of the products
    (aggregated first, so a house account with a large share of products is
    one row), and only the ids that fail it are joined back to the product
    rows; valid ids never take part in a row-level join.
    """
    products = loans.select(
        F.lit("loan").alias("product"), F.col("loan_id").alias("product_id"), "customer_id"
    ).unionByName(
        deposits.select(
            F.lit("deposit").alias("product"), F.col("deposit_id").alias("product_id"), "customer_id"
        )
    )
    product_ids = products.filter(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    standing = customer_standing(customers)
    failing = (
        product_ids.join(standing, "customer_id", "left")
        .filter(~F.coalesce(F.col("has_valid_row"), F.lit(False)))
        .select(
            "customer_id",
            F.when(F.col("has_valid_row").isNull(), "no_customer")
            .otherwise("invalid_customer")
            .alias("reason"),
        )
    )
    with_id = products.join(_stored(failing, "failing-customers"), "customer_id")
    without_id = products.filter(F.col("customer_id").isNull()).withColumn("reason", F.lit("no_customer"))
    return with_id.select("product", "product_id", "customer_id", "reason").unionByName(without_id)


def kyc_status_variants(customers: DataFrame) -> DataFrame:
    """Every raw KYC spelling with its row count, whether it passes validation and its plain form.

    Shows how many rows fail only because of case or spaces, which sizes
    the clean-up needed before such customers can be served.
    """
    counts = customers.groupBy("kyc_status").agg(F.count(F.lit(1)).alias("row_count"))
    plain = F.lower(F.trim(F.col("kyc_status")))
    return counts.select(
        "kyc_status",
        "row_count",
        F.coalesce(F.col("kyc_status").isin(*C.VALID_KYC_STATUSES), F.lit(False)).alias("passes"),
        plain.alias("plain_status"),
        F.coalesce(plain.isin(*C.VALID_KYC_STATUSES), F.lit(False)).alias("plain_passes"),
    )
