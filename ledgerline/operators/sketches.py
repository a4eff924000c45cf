"""Approximate per-group statistics with bounded memory per group.

``approx_count_distinct`` (HyperLogLog++) and ``percentile_approx``
(a Greenwald-Khanna summary) are mergeable sketches: each task builds a
fixed-size sketch per group and only the sketches are shuffled, so a
group holding a third of all rows costs the same memory as a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch (1%).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: relative rank error 1 / accuracy.
QUANTILE_ACCURACY = 10000


def borrower_count_estimate(loans: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct borrowers per loan type."""
    return loans.groupBy("loan_type").agg(
        F.approx_count_distinct("customer_id", rsd).alias("approx_borrowers")
    )


def loan_amount_quantiles(loans: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of loan amount per loan type."""
    q = F.percentile_approx("loan_amount", [0.5, 0.9, 0.99], accuracy)
    return (
        loans.groupBy("loan_type")
        .agg(q.alias("q"))
        .select(
            "loan_type",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )
