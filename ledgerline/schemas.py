"""Column layouts of the three raw banking tables.

Each raw table is the business columns of its landing CSV files, in file
order, followed by two lineage columns that the loads fill in.  Loads bind
CSV fields by position, so the order of these lists matters.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LINEAGE = [("source_file", StringType()), ("ingestion_timestamp", TimestampType())]

CUSTOMER_FIELDS = [
    ("customer_id", LongType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("email", StringType()),
    ("phone", StringType()),
    ("date_of_birth", DateType()),
    ("address", StringType()),
    ("city", StringType()),
    ("state", StringType()),
    ("country", StringType()),
    ("postal_code", StringType()),
    ("account_type", StringType()),
    ("kyc_status", StringType()),
    ("created_at", TimestampType()),
    ("updated_at", TimestampType()),
]

LOAN_FIELDS = [
    ("loan_id", LongType()),
    ("customer_id", LongType()),
    ("loan_type", StringType()),
    ("loan_amount", DoubleType()),
    ("interest_rate", DoubleType()),
    ("tenure_months", IntegerType()),
    ("emi_amount", DoubleType()),
    ("sanctioned_date", DateType()),
    ("maturity_date", DateType()),
    ("loan_status", StringType()),
    ("credit_score", IntegerType()),
    ("collateral_type", StringType()),
    ("processing_fee", DoubleType()),
    ("gst_amount", DoubleType()),
    ("total_payable", DoubleType()),
    ("created_at", TimestampType()),
]

DEPOSIT_FIELDS = [
    ("deposit_id", LongType()),
    ("customer_id", LongType()),
    ("deposit_type", StringType()),
    ("principal_amount", DoubleType()),
    ("interest_rate", DoubleType()),
    ("tenure_months", IntegerType()),
    ("maturity_amount", DoubleType()),
    ("interest_earned", DoubleType()),
    ("start_date", DateType()),
    ("maturity_date", DateType()),
    ("auto_renewal", BooleanType()),
    ("premature_withdrawal", BooleanType()),
    ("penalty_amount", DoubleType()),
    ("nominee_name", StringType()),
    ("relationship", StringType()),
    ("created_at", TimestampType()),
]

# Business fields of each landing folder, in file order.
FOLDER_FIELDS: dict[str, list[tuple[str, DataType]]] = {
    "customers": CUSTOMER_FIELDS,
    "loans": LOAN_FIELDS,
    "deposits": DEPOSIT_FIELDS,
}


def struct(fields: list[tuple[str, DataType]]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


def names(fields: list[tuple[str, DataType]]) -> list[str]:
    return [name for name, _ in fields]


CUSTOMER_SCHEMA = struct(CUSTOMER_FIELDS + LINEAGE)
LOAN_SCHEMA = struct(LOAN_FIELDS + LINEAGE)
DEPOSIT_SCHEMA = struct(DEPOSIT_FIELDS + LINEAGE)

CUSTOMER_COLUMNS = names(CUSTOMER_FIELDS + LINEAGE)
LOAN_COLUMNS = names(LOAN_FIELDS + LINEAGE)
DEPOSIT_COLUMNS = names(DEPOSIT_FIELDS + LINEAGE)
LINEAGE_COLUMNS = names(LINEAGE)


def expected_header(folder: str) -> str:
    """The header line a landing file of ``folder`` must carry."""
    return ",".join(names(FOLDER_FIELDS[folder]))
