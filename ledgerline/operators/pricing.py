"""Pricing a whole loan or deposit book, and auditing stored prices against it.

Each function is one projection over the book (no shuffle), so pricing
scales with the scan.  The audits unpivot the compared columns with
``inline`` and keep only the disagreeing ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import money as M

# Largest difference between a stored and a recomputed amount still taken as equal.
PRICE_TOLERANCE = 0.005

LOAN_PRICE_COLUMNS = ["emi_amount", "processing_fee", "gst_amount", "total_payable"]
DEPOSIT_PRICE_COLUMNS = ["interest_earned", "maturity_amount", "penalty_amount"]


def loan_emi(loans: DataFrame) -> DataFrame:
    return loans.select(
        "loan_id", M.emi("loan_amount", "interest_rate", "tenure_months").alias("emi_amount")
    )


def loan_processing_fee(loans: DataFrame) -> DataFrame:
    return loans.select("loan_id", M.processing_fee("loan_amount").alias("processing_fee"))


def loan_fee_tax(loans: DataFrame) -> DataFrame:
    """Tax on the stored processing fee."""
    return loans.select("loan_id", M.gst("processing_fee").alias("gst_amount"))


def loan_total_payable(loans: DataFrame) -> DataFrame:
    """Total of instalments from the stored instalment."""
    return loans.select(
        "loan_id", M.total_payable("emi_amount", "tenure_months").alias("total_payable")
    )


def loan_price_columns(
    amount: str = "loan_amount", rate: str = "interest_rate", tenure: str = "tenure_months"
) -> dict[str, Column]:
    """Recomputed instalment, fee, tax and total, each from the rounded one before."""
    emi = M.emi(amount, rate, tenure)
    fee = M.processing_fee(amount)
    return {
        "emi_amount": emi,
        "processing_fee": fee,
        "gst_amount": M.gst(fee),
        "total_payable": M.total_payable(emi, tenure),
    }


def deposit_price_columns(
    principal: str = "principal_amount",
    rate: str = "interest_rate",
    tenure: str = "tenure_months",
    withdrawn: str = "premature_withdrawal",
) -> dict[str, Column]:
    """Recomputed full-term interest, maturity amount and penalty, in that order."""
    interest = M.term_interest(principal, rate, tenure)
    return {
        "interest_earned": interest,
        "maturity_amount": M.maturity_amount(principal, interest),
        "penalty_amount": M.withdrawal_penalty(withdrawn, interest),
    }


def price_loan_book(loans: DataFrame) -> DataFrame:
    cols = loan_price_columns()
    return loans.select("loan_id", *[c.alias(n) for n, c in cols.items()])


def price_deposit_book(deposits: DataFrame) -> DataFrame:
    cols = deposit_price_columns()
    return deposits.select("deposit_id", *[c.alias(n) for n, c in cols.items()])


def deposit_term_interest(deposits: DataFrame) -> DataFrame:
    return deposits.select(
        "deposit_id",
        M.term_interest("principal_amount", "interest_rate", "tenure_months").alias(
            "interest_earned"
        ),
    )


def deposit_maturity_amount(deposits: DataFrame) -> DataFrame:
    """Maturity amount from the stored interest."""
    return deposits.select(
        "deposit_id", M.maturity_amount("principal_amount", "interest_earned").alias("maturity_amount")
    )


def deposit_withdrawal_penalty(deposits: DataFrame) -> DataFrame:
    """Penalty from the stored interest."""
    return deposits.select(
        "deposit_id",
        M.withdrawal_penalty("premature_withdrawal", "interest_earned").alias("penalty_amount"),
    )


def _differs(stored: Column, expected: Column) -> Column:
    one_side_null = stored.isNull() != expected.isNull()
    both_far = F.abs(stored - expected) > PRICE_TOLERANCE
    return F.coalesce(one_side_null | both_far, F.lit(False))


def _audit(book: DataFrame, id_col: str, expected: dict[str, Column]) -> DataFrame:
    checks = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).cast("double").alias("stored_value"),
            exp.alias("expected_value"),
        )
        for name, exp in expected.items()
    ]
    long_form = book.select(F.col(id_col), F.inline(F.array(*checks)))
    return long_form.filter(_differs(F.col("stored_value"), F.col("expected_value")))


def loan_pricing_audit(loans: DataFrame) -> DataFrame:
    """One row per loan row and price column whose stored value disagrees with pricing."""
    return _audit(loans, "loan_id", loan_price_columns())


def deposit_pricing_audit(deposits: DataFrame) -> DataFrame:
    """One row per deposit row and price column whose stored value disagrees with pricing."""
    return _audit(deposits, "deposit_id", deposit_price_columns())
