"""Validated and enriched views of the raw tables (the silver layer).

These are lazy ``DataFrame -> DataFrame`` functions: they add columns or
filter rows and never trigger an action, so they can be named as views and
inlined by the optimizer into every report that reads them.  Nothing is
deduplicated or normalised here; repeated rows and repeated ids are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import classify as C


def flag_valid_customers(customers: DataFrame) -> DataFrame:
    """customer_id, kyc_status and whether the row passes identity and KYC checks."""
    return customers.select("customer_id", "kyc_status", C.valid_customer().alias("is_valid"))


def customers_silver(customers: DataFrame) -> DataFrame:
    """Raw customer rows that pass the checks, plus their email domain."""
    return customers.filter(C.valid_customer_filter()).withColumn("email_domain", C.email_domain())


def customer_quarantine(customers: DataFrame) -> DataFrame:
    """The raw customer rows that ``customers_silver`` drops, each with its reason.

    Together with ``customers_silver`` these rows make up the raw table exactly.
    """
    reason = F.when(F.col("customer_id").isNull(), "missing_id").otherwise("invalid_kyc_status")
    return customers.filter(C.invalid_customer_filter()).withColumn("reason", reason)


def with_email_domain(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id", "email", C.email_domain().alias("email_domain"))


def loans_silver(loans: DataFrame, as_of: C.DateLike = None) -> DataFrame:
    """Every raw loan row with its size band, credit-risk band and age in days."""
    return loans.withColumns(
        {
            "loan_category": C.loan_size_band(),
            "risk_category": C.credit_risk_band(),
            "days_since_sanction": C.days_since("sanctioned_date", as_of),
        }
    )


def deposits_silver(deposits: DataFrame, as_of: C.DateLike = None) -> DataFrame:
    """Every raw deposit row with days to maturity, maturity status and annual interest."""
    with_days = deposits.withColumn("days_to_maturity", C.days_until("maturity_date", as_of))
    return with_days.withColumns(
        {
            "maturity_status": C.maturity_status(),
            "annual_interest_earned": C.annual_interest(),
        }
    )


def loan_size_bands(loans: DataFrame) -> DataFrame:
    return loans.select("loan_id", "loan_amount", C.loan_size_band().alias("loan_category"))


def credit_risk_bands(loans: DataFrame) -> DataFrame:
    return loans.select("loan_id", "credit_score", C.credit_risk_band().alias("risk_category"))


def loan_ages(loans: DataFrame, as_of: C.DateLike = None) -> DataFrame:
    return loans.select(
        "loan_id",
        "sanctioned_date",
        C.days_since("sanctioned_date", as_of).alias("days_since_sanction"),
    )


def deposit_days_to_maturity(deposits: DataFrame, as_of: C.DateLike = None) -> DataFrame:
    return deposits.select(
        "deposit_id",
        "maturity_date",
        C.days_until("maturity_date", as_of).alias("days_to_maturity"),
    )


def deposit_maturity_status(deposits: DataFrame, as_of: C.DateLike = None) -> DataFrame:
    days = deposits.select(
        "deposit_id", C.days_until("maturity_date", as_of).alias("days_to_maturity")
    )
    return days.withColumn("maturity_status", C.maturity_status())


def deposit_annual_interest(deposits: DataFrame) -> DataFrame:
    return deposits.select("deposit_id", C.annual_interest().alias("annual_interest_earned"))


def sanction_months(loans: DataFrame) -> DataFrame:
    return loans.select(
        "loan_id", "sanctioned_date", C.year_month("sanctioned_date").alias("sanction_year_month")
    )
