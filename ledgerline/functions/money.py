"""Loan and deposit pricing as Spark column expressions.

Amounts are rounded to the cent with ``r2``, half to even on the value
times 100, and each step uses the rounded result of the step before it, so
a whole book can be priced in one projection without any Python UDF.
Rates are percent per year.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Processing fee as a fraction of the loan amount.
PROCESSING_FEE_RATE = 0.01
# Goods and services tax as a fraction of the processing fee.
GST_RATE = 0.18
# Share of the full-term interest charged when a deposit is withdrawn early.
EARLY_WITHDRAWAL_PENALTY_SHARE = 0.5


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def r2(x: Column | str) -> Column:
    """Round to two places, half to even on ``x * 100``."""
    return F.rint(_c(x) * 100) / 100


def emi(amount: Column | str, rate: Column | str, tenure: Column | str) -> Column:
    """Equated monthly instalment on a reducing balance.

    ``P * i * g / (g - 1)`` with ``i = rate / 1200`` and ``g = (1 + i) ** n``;
    a zero rate repays ``P / n`` a month, and a tenure of zero or less has
    no instalment.  A rate so small that ``g`` rounds to exactly 1 takes the
    same ``P / n`` (the formula's limit) instead of dividing by zero.
    """
    p, r, n = _c(amount), _c(rate), _c(tenure)
    i = r / 1200
    g = F.pow(1 + i, n)
    return (
        F.when(n <= 0, F.lit(None).cast("double"))
        .when((r == 0) | (g == 1), r2(p / n))
        .otherwise(r2(p * i * g / (g - 1)))
    )


def processing_fee(amount: Column | str) -> Column:
    return r2(_c(amount) * PROCESSING_FEE_RATE)


def gst(fee: Column | str) -> Column:
    return r2(_c(fee) * GST_RATE)


def total_payable(emi_amount: Column | str, tenure: Column | str) -> Column:
    """All instalments together, excluding fee and tax."""
    return r2(_c(emi_amount) * _c(tenure))


def term_interest(principal: Column | str, rate: Column | str, tenure: Column | str) -> Column:
    """Simple interest over the full term of a deposit."""
    return r2(_c(principal) * _c(rate) * _c(tenure) / 1200)


def maturity_amount(principal: Column | str, interest: Column | str) -> Column:
    """Principal plus full-term interest; a penalty is never deducted."""
    return r2(_c(principal) + _c(interest))


def withdrawal_penalty(withdrawn: Column | str, interest: Column | str) -> Column:
    """Half the full-term interest when withdrawn early, else 0.0 (NULL flag too)."""
    return F.when(_c(withdrawn), r2(_c(interest) * EARLY_WITHDRAWAL_PENALTY_SHARE)).otherwise(
        F.lit(0.0)
    )


def guarded_pct(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator * 100`` when the denominator is positive, else 0."""
    num, den = _c(numerator), _c(denominator)
    return F.when(den > 0, num / den * 100).otherwise(F.lit(0.0))
