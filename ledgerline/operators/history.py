"""What the bank knew when: past versions of customers and loans.

Raw rows are versions of a record, in order of their load time.  Every
function works on whole tables and drops repeated versions before it orders
the versions of one record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..schemas import CUSTOMER_FIELDS, LINEAGE_COLUMNS, names

# Sums that rows enter and leave again must be exact; six decimals hold any amount of money.
EXACT = "decimal(38,6)"
MICROS_PER_DAY = 86_400_000_000
# Columns that change with every delivery of a customer, whether or not the customer does.
DELIVERY_COLUMNS = ("created_at", "updated_at", *LINEAGE_COLUMNS)


def customer_versions(customers: DataFrame) -> DataFrame:
    """Every version of each customer with the period in which it was valid.

    Of a customer's rows with one load time the last updated counts, then the
    greatest.  A row starts a version if any column but the delivery columns
    differs from the customer's row before it.  ``valid_to`` is NULL for the
    version that still holds; periods leave no gap.
    """
    columns = [*names(CUSTOMER_FIELDS), *LINEAGE_COLUMNS]
    greatest = [F.desc("updated_at"), *(F.desc(c) for c in columns)]
    at_once = Window.partitionBy("customer_id", "ingestion_timestamp").orderBy(*greatest)
    counting = customers.filter("customer_id IS NOT NULL").select(*columns)
    counting = counting.withColumn("_place", F.row_number().over(at_once)).filter("_place = 1").drop("_place")
    in_order = Window.partitionBy("customer_id").orderBy("ingestion_timestamp")
    state = F.struct(*(c for c in columns if c not in DELIVERY_COLUMNS))
    before = F.lag(state).over(in_order)
    started = counting.withColumn("_same", before.eqNullSafe(state)).filter("NOT _same").drop("_same")
    return started.withColumnRenamed("ingestion_timestamp", "valid_from").withColumn(
        "valid_to", F.lead("valid_from").over(Window.partitionBy("customer_id").orderBy("valid_from"))
    )


def extend_history(history: DataFrame, rows: DataFrame) -> DataFrame:
    """``history`` with later ``rows`` added: a changed row closes the version that it replaces.

    Rows loaded no later than the start of the customer's open version are
    known already.  Loads must come in order, each whole.
    """
    opened = history.filter("valid_to IS NULL")
    known_to = opened.select("customer_id", F.col("valid_from").alias("_known_to"))
    later = rows.join(known_to, "customer_id", "left").filter("_known_to IS NULL OR ingestion_timestamp > _known_to")
    current = opened.drop("valid_to").withColumnRenamed("valid_from", "ingestion_timestamp")
    continued = customer_versions(current.unionByName(later.select(*current.columns)))
    return history.filter("valid_to IS NOT NULL").unionByName(continued)


def _month(when: Column) -> Column:
    return F.trunc(when, "month")


def loan_book_history(loans: DataFrame) -> DataFrame:
    """The loan book at every month-end as it was known then, per loan type and status.

    A loan's last version of a month adds to the month in which it was loaded
    and subtracts in the month of the next one.  The sums of these changes, a
    few rows a month, give every month-end; no loan is repeated per month.
    """
    versions = loans.filter("loan_id IS NOT NULL").select(
        "loan_id", "loan_type", "loan_status", F.expr(f"try_cast(loan_amount AS {EXACT})").alias("amount"), "loan_amount",
        _month(F.col("ingestion_timestamp")).alias("month"), "ingestion_timestamp", "created_at",
    )
    newest = [F.desc(c) for c in ("ingestion_timestamp", "created_at", "loan_status", "loan_type", "loan_amount")]
    last = versions.withColumn("_place", F.row_number().over(Window.partitionBy("loan_id", "month").orderBy(*newest))).filter("_place = 1")
    replaced = last.withColumn("until", F.lead("month").over(Window.partitionBy("loan_id").orderBy("month")))
    sides = F.array(F.struct(F.col("month").alias("month"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("month"), F.lit(-1).alias("sign")))
    changes = replaced.select("loan_type", "loan_status", "amount", F.explode(sides).alias("side")).filter("side.month IS NOT NULL")
    keys = ["loan_type", "loan_status"]
    monthly = changes.groupBy(F.col("side.month").alias("month"), *keys).agg(
        F.sum("side.sign").alias("loans"),
        F.sum(F.when(F.col("amount").isNotNull(), F.col("side.sign")).otherwise(0)).alias("known"),
        F.sum(F.col("side.sign") * F.coalesce("amount", F.lit(0))).alias("sanctioned"),
    )
    so_far = Window.partitionBy(*keys).orderBy("month")
    last_month = F.max("month").over(Window.partitionBy())  # over the few rows a month that are left
    standing = monthly.select(
        *keys, "month", F.coalesce(F.date_sub(F.lead("month").over(so_far), 1), last_month).alias("to"),
        *(F.sum(c).over(so_far).alias(c) for c in ("loans", "known", "sanctioned")),
    ).filter("loans > 0")
    months = standing.withColumn("month", F.explode(F.expr("sequence(month, to, interval 1 month)")))
    total = F.when(F.col("known") > 0, F.col("sanctioned").cast("double"))
    return months.select(F.last_day("month").alias("month_end"), *keys, F.col("loans").alias("loan_count"), total.alias("total_sanctioned"))


def loan_status_migration(loans: DataFrame) -> DataFrame:
    """How often loans moved from one status to the next between loaded versions, and how long it took."""
    version = ["loan_id", "ingestion_timestamp", "created_at", "loan_status"]
    versions = loans.filter("loan_id IS NOT NULL").select(*version).distinct()
    in_order = Window.partitionBy("loan_id").orderBy(*(F.asc_nulls_first(c) for c in version[1:]))
    following = F.lead(F.struct("loan_status", "ingestion_timestamp")).over(in_order)
    moves = versions.withColumn("next", following).filter("next IS NOT NULL")
    days = (F.unix_micros("next.ingestion_timestamp") - F.unix_micros("ingestion_timestamp")) / MICROS_PER_DAY
    counted = moves.groupBy(F.col("loan_status").alias("from_status"), F.col("next.loan_status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("move_count"), F.avg(days).alias("avg_days")
    )
    share = 100.0 * F.col("move_count") / F.sum("move_count").over(Window.partitionBy("from_status"))
    return counted.select("from_status", "to_status", "move_count", share.alias("move_share_pct"), "avg_days")
