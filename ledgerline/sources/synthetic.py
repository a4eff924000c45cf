"""Synthetic customer, loan and deposit tables of any size, built by Spark.

Rows come from ``spark.range`` and every random draw is a hash of
(seed, column, row id), so the same arguments give the same rows whatever
the partitioning or cluster size, and generation scales out with the
range.  Loans and deposits are priced with the same expressions as the
book-pricing jobs.
"""

from __future__ import annotations

import datetime as dt
import math
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.pricing import deposit_price_columns, loan_price_columns
from ..operators.ranking import consecutive_positions
from ..schemas import CUSTOMER_FIELDS, DEPOSIT_FIELDS, LOAN_FIELDS

DEFAULT_SEED = 42
DEFAULT_CUSTOMERS = 10000
DEFAULT_LOANS = 15000
DEFAULT_DEPOSITS = 20000

# Value lists of the sample data.
FIRST_NAMES = ["Aarav", "Anjali", "Diya", "Kabir", "Meera", "Rohan", "Sana", "Vikram"]
LAST_NAMES = ["Das", "Gill", "Iyer", "Khan", "Nair", "Patil", "Reddy", "Sharma"]
CITIES = ["Nagpur", "Jaipur", "Lucknow", "Kochi", "Nashik", "Amritsar", "Bhubaneswar", "Guwahati"]
# Drawn uniformly from these eight entries, so 'MH' has double weight.
STATES = ["MH", "RJ", "UP", "KL", "MH", "PB", "OD", "AS"]
EMAIL_DOMAIN = "testbank.example"
ADDRESS_PREFIX = "House "
COUNTRY = "India"
ACCOUNT_TYPES = [("savings", 0.5), ("checking", 0.3), ("both", 0.2)]
KYC_STATUSES = [("verified", 0.85), ("pending", 0.10), ("rejected", 0.05)]

LOAN_TYPES = [("personal", 0.30), ("home", 0.25), ("auto", 0.20), ("education", 0.15), ("business", 0.10)]
LOAN_TENURES = [(12, 0.10), (24, 0.15), (36, 0.20), (60, 0.20), (120, 0.15), (180, 0.10), (240, 0.10)]
LOAN_STATUSES = [("active", 0.60), ("closed", 0.25), ("defaulted", 0.05), ("pending", 0.10)]
COLLATERAL_TYPES = ["none", "property", "vehicle", "gold", "fd"]

DEPOSIT_TYPES = [("fd", 0.35), ("rd", 0.25), ("savings", 0.30), ("current", 0.10)]
DEPOSIT_TENURES = [6, 12, 24, 36, 60]
NOMINEE_NAMES = ["Asha Rao", "Imran Shaikh", "Joseph Mathew", "Leela Menon"]
RELATIONSHIPS = ["spouse", "parent", "child", "sibling", "grandchild", "friend"]

_TWO_POW_52 = float(2**52)


def uniform(seed: int, column: str, row_id: Column | None = None) -> Column:
    """A value in (0, 1) hashed from the seed, the column name and the row id."""
    rid = F.col("id") if row_id is None else row_id
    h = F.xxhash64(F.lit(seed), F.lit(column), rid)
    return (F.shiftrightunsigned(h, 12).cast("double") + 0.5) / _TWO_POW_52


def pick(u: Column, values: list) -> Column:
    """Uniform choice from ``values``."""
    idx = F.least(F.floor(u * len(values)), F.lit(len(values) - 1)).cast("int")
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx + 1)


def weighted(u: Column, choices: list[tuple]) -> Column:
    """Choice by cumulative weights."""
    expr = None
    total = 0.0
    for value, weight in choices[:-1]:
        total += weight
        expr = F.when(u < total, F.lit(value)) if expr is None else expr.when(u < total, F.lit(value))
    last = F.lit(choices[-1][0])
    return last if expr is None else expr.otherwise(last)


def uniform_int(u: Column, lo: int, hi: int) -> Column:
    return (F.lit(lo) + F.floor(u * (hi - lo + 1))).cast("bigint")


def clipped_exponential(u: Column, mean: float, lo: float, hi: float) -> Column:
    return F.least(F.greatest(-F.lit(mean) * F.log(u), F.lit(lo)), F.lit(hi))


def clipped_normal(u1: Column, u2: Column, mean: float, sd: float, lo: float, hi: float) -> Column:
    z = F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * math.pi * u2)
    return F.least(F.greatest(F.lit(mean) + F.lit(sd) * z, F.lit(lo)), F.lit(hi))


def spaced_dates(start: str, end: str, n: int) -> Column:
    """Dates evenly spaced in id order from ``start`` to ``end``, cut to a day."""
    span = (dt.date.fromisoformat(end) - dt.date.fromisoformat(start)).days
    offset = F.expr(f"CAST((id - 1) * {span} DIV {max(n - 1, 1)} AS INT)")
    return F.date_add(F.lit(dt.date.fromisoformat(start)), offset)


def days_before(now: dt.datetime, days: Column) -> Column:
    now_micros = int(now.timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(now_micros) - days * F.lit(86_400_000_000))


def _now(now: dt.datetime | None) -> dt.datetime:
    if now is None:
        return dt.datetime.now(dt.timezone.utc)
    if now.tzinfo is None:
        return now.replace(tzinfo=dt.timezone.utc)
    return now


def generate_customers(
    spark: SparkSession,
    n: int = DEFAULT_CUSTOMERS,
    seed: int = DEFAULT_SEED,
    now: dt.datetime | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Customers 1..n with the sample data's columns and distributions."""
    now = _now(now)
    u = partial(uniform, seed)
    rows = spark.range(1, n + 1, numPartitions=num_partitions).select(
        F.col("id").alias("customer_id"),
        pick(u("first_name"), FIRST_NAMES).alias("first_name"),
        pick(u("last_name"), LAST_NAMES).alias("last_name"),
        F.concat(F.lit("customer"), F.col("id"), F.lit("@" + EMAIL_DOMAIN)).alias("email"),
        F.concat(F.lit("555-"), uniform_int(u("phone"), 1000, 9999)).alias("phone"),
        spaced_dates("1960-01-01", "2000-12-31", n).alias("date_of_birth"),
        F.concat(F.lit(ADDRESS_PREFIX), F.col("id")).alias("address"),
        pick(u("city"), CITIES).alias("city"),
        pick(u("state"), STATES).alias("state"),
        F.lit(COUNTRY).alias("country"),
        uniform_int(u("postal_code"), 100000, 999999).cast("string").alias("postal_code"),
        weighted(u("account_type"), ACCOUNT_TYPES).alias("account_type"),
        weighted(u("kyc_status"), KYC_STATUSES).alias("kyc_status"),
        days_before(now, uniform_int(u("created_at"), 0, 365)).alias("created_at"),
        days_before(now, uniform_int(u("updated_at"), 0, 30)).alias("updated_at"),
    )
    return rows.select(*[F.col(c).cast(t) for c, t in CUSTOMER_FIELDS])


def index_customer_ids(customers: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Number the distinct non-NULL customer ids 0..k-1 in id order, without one big partition."""
    ids = customers.filter(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    index = consecutive_positions(ids, ["customer_id"], path, "_idx")
    count = index.agg(F.count(F.lit(1))).first()[0]
    return index, int(count)


def _assign_customers(rows: DataFrame, seed: int, customer_index: DataFrame | None, n_customers: int) -> DataFrame:
    u = uniform(seed, "customer_id")
    if customer_index is None:
        return rows.withColumn("customer_id", uniform_int(u, 1, n_customers))
    with_idx = rows.withColumn("_idx", F.least(F.floor(u * n_customers), F.lit(n_customers - 1)).cast("long"))
    return with_idx.join(customer_index, "_idx").drop("_idx")


def generate_loans(
    spark: SparkSession,
    n: int = DEFAULT_LOANS,
    seed: int = DEFAULT_SEED,
    now: dt.datetime | None = None,
    n_customers: int = DEFAULT_CUSTOMERS,
    customer_index: DataFrame | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Loans 1..n tied to customers and priced like the loan book.

    Owners are uniform over customers 1..``n_customers``, or over the ids
    of ``customer_index`` (from ``index_customer_ids``) when given.
    """
    now = _now(now)
    u = partial(uniform, seed)
    base = spark.range(1, n + 1, numPartitions=num_partitions).select(
        F.col("id"),
        F.col("id").alias("loan_id"),
        weighted(u("loan_type"), LOAN_TYPES).alias("loan_type"),
        clipped_exponential(u("loan_amount"), 500000.0, 50000.0, 5000000.0).alias("loan_amount"),
        clipped_normal(u("interest_rate"), u("interest_rate_angle"), 12.0, 3.0, 8.0, 24.0).alias("interest_rate"),
        weighted(u("tenure_months"), LOAN_TENURES).cast("int").alias("tenure_months"),
        spaced_dates("2020-01-01", "2026-05-01", n).alias("sanctioned_date"),
        spaced_dates("2021-01-01", "2046-05-01", n).alias("maturity_date"),
        weighted(u("loan_status"), LOAN_STATUSES).alias("loan_status"),
        uniform_int(u("credit_score"), 300, 899).cast("int").alias("credit_score"),
        pick(u("collateral_type"), COLLATERAL_TYPES).alias("collateral_type"),
        days_before(now, uniform_int(u("created_at"), 0, 365)).alias("created_at"),
    )
    priced = _assign_customers(base, seed, customer_index, n_customers).withColumns(loan_price_columns())
    return priced.select(*[F.col(c).cast(t) for c, t in LOAN_FIELDS])


def generate_deposits(
    spark: SparkSession,
    n: int = DEFAULT_DEPOSITS,
    seed: int = DEFAULT_SEED,
    now: dt.datetime | None = None,
    n_customers: int = DEFAULT_CUSTOMERS,
    customer_index: DataFrame | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Deposits 1..n tied to customers and priced like the deposit book."""
    now = _now(now)
    u = partial(uniform, seed)
    base = spark.range(1, n + 1, numPartitions=num_partitions).select(
        F.col("id"),
        F.col("id").alias("deposit_id"),
        weighted(u("deposit_type"), DEPOSIT_TYPES).alias("deposit_type"),
        clipped_exponential(u("principal_amount"), 300000.0, 10000.0, 2000000.0).alias("principal_amount"),
        clipped_normal(u("interest_rate"), u("interest_rate_angle"), 7.0, 1.5, 3.0, 12.0).alias("interest_rate"),
        pick(u("tenure_months"), DEPOSIT_TENURES).cast("int").alias("tenure_months"),
        spaced_dates("2020-01-01", "2026-05-01", n).alias("start_date"),
        spaced_dates("2020-07-01", "2031-05-01", n).alias("maturity_date"),
        (u("auto_renewal") < 0.4).alias("auto_renewal"),
        (u("premature_withdrawal") < 0.1).alias("premature_withdrawal"),
        pick(u("nominee_name"), NOMINEE_NAMES).alias("nominee_name"),
        pick(u("relationship"), RELATIONSHIPS).alias("relationship"),
        days_before(now, uniform_int(u("created_at"), 0, 365)).alias("created_at"),
    )
    priced = _assign_customers(base, seed, customer_index, n_customers).withColumns(deposit_price_columns())
    return priced.select(*[F.col(c).cast(t) for c, t in DEPOSIT_FIELDS])


# Timestamp layout of the landing CSV files: microseconds, read as UTC.
LANDING_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _landing_text(name: str, type_name: str, session_zone: str) -> Column:
    col = F.col(name)
    if type_name == "boolean":
        return F.initcap(col.cast("string")).alias(name)
    if type_name == "timestamp":
        # UTC wall-clock time, whatever the session's time zone.
        return F.date_format(F.to_utc_timestamp(col, session_zone), LANDING_TIMESTAMP_FORMAT).alias(name)
    return col


def write_landing_csv(df: DataFrame, path: str) -> None:
    """Write rows as landing CSV files: header, schema order, booleans True/False, UTC times."""
    zone = df.sparkSession.conf.get("spark.sql.session.timeZone")
    out = df.select(*[_landing_text(f.name, f.dataType.typeName(), zone) for f in df.schema.fields])
    (
        out.write.mode("errorifexists")
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("timestampFormat", LANDING_TIMESTAMP_FORMAT)
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


def typed_like(rows: DataFrame, table: DataFrame) -> DataFrame:
    """``rows`` with the types that ``table`` has for the columns of the same name."""
    types = dict(table.dtypes)
    return rows.select(*(F.col(c).cast(types.get(c, t)) for c, t in rows.dtypes))


def generate_sample_files(
    spark: SparkSession,
    root: str,
    seed: int = DEFAULT_SEED,
    now: dt.datetime | None = None,
    n_customers: int = DEFAULT_CUSTOMERS,
    n_loans: int = DEFAULT_LOANS,
    n_deposits: int = DEFAULT_DEPOSITS,
    like: DataFrame | None = None,
) -> dict[str, str]:
    """Write customers, loans and deposits built together as three CSV folders under ``root``.

    With ``like``, a customer table, the customers have its column types.
    """
    now = _now(now)
    customers = generate_customers(spark, n_customers, seed, now)
    tables = {
        "customers": typed_like(customers, like) if like is not None else customers,
        "loans": generate_loans(spark, n_loans, seed, now, n_customers),
        "deposits": generate_deposits(spark, n_deposits, seed, now, n_customers),
    }
    paths = {}
    for entity, df in tables.items():
        paths[entity] = f"{root.rstrip('/')}/{entity}"
        write_landing_csv(df, paths[entity])
    return paths

