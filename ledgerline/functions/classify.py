"""Row-level classification and date arithmetic as Spark column expressions.

Every classifier is a ``when`` chain whose last branch also takes NULL
inputs, so the result is never NULL: a missing amount is 'large', a missing
score is 'very_high_risk' and a missing maturity date is 'active'.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# KYC statuses a customer row may carry to count as valid; compared exactly.
VALID_KYC_STATUSES = ("verified", "pending", "rejected")

# Loan size bands: upper bounds (inclusive) of 'small' and 'medium'.
SMALL_LOAN_MAX = 100000
MEDIUM_LOAN_MAX = 500000

# Credit-risk bands: lower bounds (inclusive) of the three better bands.
LOW_RISK_MIN_SCORE = 750
MEDIUM_RISK_MIN_SCORE = 650
HIGH_RISK_MIN_SCORE = 550

# Deposits due within this many days are 'maturing_soon'.
MATURING_SOON_DAYS = 30

DateLike = str | dt.date | Column | None


def as_of_date(as_of: DateLike = None) -> Column:
    """The run date as a column; ``None`` means today's date."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def valid_customer_filter(customer_id: str = "customer_id", kyc_status: str = "kyc_status") -> Column:
    """Filter predicate for valid rows, in a form the Parquet scan can evaluate."""
    return F.col(customer_id).isNotNull() & F.col(kyc_status).isin(*VALID_KYC_STATUSES)


def invalid_customer_filter(customer_id: str = "customer_id", kyc_status: str = "kyc_status") -> Column:
    """Filter predicate for the rows ``valid_customer_filter`` drops, also pushable."""
    kyc = F.col(kyc_status)
    return F.col(customer_id).isNull() | kyc.isNull() | ~kyc.isin(*VALID_KYC_STATUSES)


def valid_customer(customer_id: str = "customer_id", kyc_status: str = "kyc_status") -> Column:
    """True when the id is present and the KYC status is exactly an allowed value; never NULL."""
    return F.coalesce(valid_customer_filter(customer_id, kyc_status), F.lit(False))


def email_domain(email: str = "email") -> Column:
    """Second '@'-separated piece of the email, as written; NULL without an '@'."""
    return F.get(F.split(F.col(email), "@"), 1)


def loan_size_band(amount: str = "loan_amount") -> Column:
    a = F.col(amount)
    return (
        F.when(a <= SMALL_LOAN_MAX, "small")
        .when(a <= MEDIUM_LOAN_MAX, "medium")
        .otherwise("large")
    )


def credit_risk_band(score: str = "credit_score") -> Column:
    s = F.col(score)
    return (
        F.when(s >= LOW_RISK_MIN_SCORE, "low_risk")
        .when(s >= MEDIUM_RISK_MIN_SCORE, "medium_risk")
        .when(s >= HIGH_RISK_MIN_SCORE, "high_risk")
        .otherwise("very_high_risk")
    )


def days_since(date_col: str, as_of: DateLike = None) -> Column:
    """Days from ``date_col`` to the run date; negative for a later date."""
    return F.datediff(as_of_date(as_of), F.col(date_col))


def days_until(date_col: str, as_of: DateLike = None) -> Column:
    """Days from the run date to ``date_col``; zero on the day, negative once past."""
    return F.datediff(F.col(date_col), as_of_date(as_of))


def maturity_status(days_to_maturity: str = "days_to_maturity") -> Column:
    d = F.col(days_to_maturity)
    return (
        F.when(d <= 0, "matured")
        .when(d <= MATURING_SOON_DAYS, "maturing_soon")
        .otherwise("active")
    )


def annual_interest(principal: str = "principal_amount", rate: str = "interest_rate") -> Column:
    """One year of simple interest at a percent-per-year rate, unrounded."""
    return F.col(principal) * F.col(rate) / 100


def year_month(date_col: str) -> Column:
    """Calendar month as 'yyyy-MM' text, whose order is time order."""
    return F.date_format(F.col(date_col), "yyyy-MM")
