"""Cross-report invariants over the regular and the odd tables."""

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import jobs


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_invariants(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    shares = jobs.loan_portfolio_summary(spark, tables).agg(F.sum("portfolio_share_pct")).first()[0]
    assert shares == pytest.approx(100.0)
    type_shares = jobs.portfolio_share(spark, tables).agg(F.sum("portfolio_share_pct")).first()[0]
    assert type_shares == pytest.approx(100.0)
    assert jobs.loan_report_reconciliation(spark, tables).filter(~F.col("agrees")).count() == 0
    silver = jobs.customers_silver(spark, tables)
    view = jobs.customer_360(spark, tables)
    assert view.count() == silver.count()
    quarantine = jobs.customer_quarantine(spark, tables)
    raw = spark.read.parquet(f"{tables}/bank_customers.parquet")
    assert silver.count() + quarantine.count() == raw.count()
    loans = spark.read.parquet(f"{tables}/loans.parquet")
    assert jobs.loans_silver(spark, tables).count() == loans.count()
    summary_count = jobs.loan_segment_stats(spark, tables).agg(F.sum("loan_count")).first()[0]
    assert summary_count == loans.filter("loan_id IS NOT NULL").count()
    deposits = spark.read.parquet(f"{tables}/deposits.parquet")
    ladder = jobs.deposit_portfolio_summary(spark, tables).agg(F.sum("deposit_count")).first()[0]
    assert ladder == deposits.filter("deposit_id IS NOT NULL").count()
    mix = jobs.customer_product_mix(spark, tables).agg(F.sum("customer_count")).first()[0]
    assert mix == silver.select("customer_id").distinct().count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reports_from_the_shared_rollup_equal_direct_reports(spark, data_root, scale):
    from compare import multiset_diff
    from ledgerline.operators import reports

    tables = f"{data_root}/{scale}"
    loans_s = jobs.loans_silver(spark, tables)
    rollup = reports.loan_rollup(loans_s)
    pairs = [
        (reports.loan_portfolio_summary(loans_s), reports.loan_portfolio_summary_from_rollup(rollup)),
        (reports.loan_monthly_trends(loans_s), reports.loan_monthly_trends_from_rollup(rollup)),
    ]
    for direct, rolled in pairs:
        assert rolled.columns == direct.columns
        assert dict(rolled.dtypes) == dict(direct.dtypes)
        assert multiset_diff([tuple(r) for r in rolled.collect()], [tuple(r) for r in direct.collect()]) == []


def test_customer_360_totals_of_a_repeated_customer(spark):
    from ledgerline.operators import reports, silver

    # Made-up customers: customer 1's row is copied 40 times.
    customers = spark.createDataFrame(
        [(1, "verified", "a@b")] * 40 + [(2, "pending", "c@d"), (3, "rejected", None), (4, "VERIFIED", "x@y")],
        "customer_id long, kyc_status string, email string",
    )
    loans = spark.createDataFrame(
        [(i, 1 if i % 2 else 2, 100.0 + i, "active" if i % 3 else "defaulted") for i in range(30)] + [(99, None, 5.0, "active")],
        "loan_id long, customer_id long, loan_amount double, loan_status string",
    )
    deposits = spark.createDataFrame(
        [(i, 1 if i % 4 else 3, 1000.0, 10.0) for i in range(20)],
        "deposit_id long, customer_id long, principal_amount double, interest_earned double",
    )
    valid = silver.customers_silver(customers)
    rows = reports.customer_360(valid, loans, deposits).collect()
    totals = [(r.customer_id, r.loan_count, r.total_sanctioned, r.default_count, r.deposit_count, r.total_principal) for r in rows]
    assert sorted(totals) == [(1, 15, 1725.0, 5, 15, 15000.0)] * 40 + [(2, 15, 1710.0, 5, 0, 0.0), (3, 0, 0.0, 0, 5, 5000.0)]
