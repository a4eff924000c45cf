"""Thresholds, NULL branches and worked examples of the classification and pricing rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.functions import classify as C
from ledgerline.functions import money as M
from ledgerline.operators import pricing, reports, silver

AS_OF = dt.date(2026, 6, 1)


def col_values(df, name):
    return [r[name] for r in df.collect()]


def test_valid_customers_and_email_domain(spark):
    # Made-up customer ids, statuses and emails for the test.
    rows = [
        (1, "verified", "a@X.org"),
        (2, "pending", "a@b@c"),
        (3, "rejected", "a@"),
        (4, "VERIFIED", None),
        (5, " verified", "no-at-sign"),
        (6, "expired", "A@X.ORG "),
        (None, "verified", "x@y"),
        (7, None, "x@y"),
        (1, "verified", "a@X.org"),
    ]
    df = spark.createDataFrame(rows, "customer_id long, kyc_status string, email string")
    flags = [r.is_valid for r in silver.flag_valid_customers(df).collect()]
    assert flags == [True, True, True, False, False, False, False, False, True]
    domains = col_values(df.select(C.email_domain().alias("d")), "d")
    assert domains == ["X.org", "b", "", None, None, "X.ORG ", "y", "y", "X.org"]
    kept = silver.customers_silver(df)
    assert kept.count() == 4
    quarantined = silver.customer_quarantine(df)
    assert quarantined.count() + kept.count() == df.count()
    reasons = {r.customer_id: r.reason for r in quarantined.collect()}
    assert reasons[None] == "missing_id" and reasons[4] == "invalid_kyc_status"


def test_size_and_risk_bands(spark):
    amounts = [-1.0, 100000.0, 100000.01, 500000.0, 500000.01, None]
    df = spark.createDataFrame([(a,) for a in amounts], "loan_amount double")
    bands = col_values(df.select(C.loan_size_band().alias("b")), "b")
    assert bands == ["small", "small", "medium", "medium", "large", "large"]
    scores = [750, 749, 650, 649, 550, 549, None]
    df = spark.createDataFrame([(s,) for s in scores], "credit_score int")
    risks = col_values(df.select(C.credit_risk_band().alias("r")), "r")
    assert risks == [
        "low_risk", "medium_risk", "medium_risk", "high_risk", "high_risk", "very_high_risk", "very_high_risk"
    ]


def test_dates_and_maturity(spark):
    dates = [AS_OF - dt.timedelta(days=1), AS_OF, AS_OF + dt.timedelta(days=1),
             AS_OF + dt.timedelta(days=30), AS_OF + dt.timedelta(days=31), None]
    df = spark.createDataFrame([(i, d) for i, d in enumerate(dates)], "deposit_id long, maturity_date date")
    out = silver.deposit_maturity_status(df, AS_OF).orderBy("deposit_id").collect()
    assert [r.days_to_maturity for r in out] == [-1, 0, 1, 30, 31, None]
    assert [r.maturity_status for r in out] == ["matured", "matured", "maturing_soon", "maturing_soon", "active", "active"]
    loans = spark.createDataFrame([(1, AS_OF + dt.timedelta(days=1)), (2, None)], "loan_id long, sanctioned_date date")
    assert [r.days_since_sanction for r in silver.loan_ages(loans, AS_OF).orderBy("loan_id").collect()] == [-1, None]
    months = silver.sanction_months(spark.createDataFrame([(1, dt.date(2024, 3, 9))], "loan_id long, sanctioned_date date"))
    assert months.first().sanction_year_month == "2024-03"


def test_r2_rounds_half_to_even_on_cents(spark):
    df = spark.createDataFrame([(0.125,), (1.005,), (8.345,), (10.075,)], "x double")
    assert col_values(df.select(M.r2("x").alias("y")), "y") == [0.12, 1.0, 8.35, 10.07]


def test_loan_pricing_worked_example(spark):
    df = spark.createDataFrame(
        [(1, 100000.0, 12.0, 12), (2, 1200.0, 0.0, 12), (3, 5000.0, 10.0, 0), (4, None, 10.0, 12)],
        "loan_id long, loan_amount double, interest_rate double, tenure_months int",
    )
    out = {r.loan_id: r for r in pricing.price_loan_book(df).collect()}
    assert (out[1].emi_amount, out[1].processing_fee, out[1].gst_amount, out[1].total_payable) == (
        8884.88, 1000.0, 180.0, 106618.56
    )
    assert out[2].emi_amount == 100.0
    tiny = spark.createDataFrame([(9, 1200.0, 1e-13, 12)], "loan_id long, loan_amount double, interest_rate double, tenure_months int")
    assert pricing.price_loan_book(tiny).first().emi_amount == 100.0
    assert out[3].emi_amount is None and out[3].total_payable is None
    assert out[4].emi_amount is None and out[4].processing_fee is None


def test_deposit_pricing_worked_example(spark):
    df = spark.createDataFrame(
        [(1, 100000.0, 7.0, 24, True), (2, 100000.0, 7.0, 24, False), (3, 100000.0, 7.0, 24, None)],
        "deposit_id long, principal_amount double, interest_rate double, tenure_months int, premature_withdrawal boolean",
    )
    out = {r.deposit_id: r for r in pricing.price_deposit_book(df).collect()}
    assert (out[1].interest_earned, out[1].maturity_amount, out[1].penalty_amount) == (14000.0, 114000.0, 7000.0)
    assert out[2].penalty_amount == 0.0 and out[3].penalty_amount == 0.0
    ann = silver.deposit_annual_interest(df).first().annual_interest_earned
    assert ann == pytest.approx(7000.0)


def test_pricing_audit_flags_one_sided_nulls_and_far_values(spark):
    # Made-up stored prices, two of them deliberately wrong.
    df = spark.createDataFrame(
        [(1, 100000.0, 12.0, 12, 8884.88, 1000.0, 180.0, 106618.56),
         (2, 100000.0, 12.0, 12, 8884.884, 1000.0, 180.0, None),
         (3, 100000.0, 12.0, 12, 9000.0, 1000.0, 180.0, 106618.56)],
        "loan_id long, loan_amount double, interest_rate double, tenure_months int, emi_amount double, "
        "processing_fee double, gst_amount double, total_payable double",
    )
    found = sorted((r.loan_id, r.column_name) for r in pricing.loan_pricing_audit(df).collect())
    assert found == [(2, "total_payable"), (3, "emi_amount")]


def _loans(spark, rows):
    return spark.createDataFrame(
        rows,
        "loan_id long, loan_type string, loan_amount double, loan_status string, sanctioned_date date, "
        "interest_rate double, credit_score int",
    )


def test_default_rate_counts_null_ids(spark):
    df = _loans(spark, [(1, "home", 10.0, "defaulted", None, 1.0, 600), (None, "home", 20.0, "defaulted", None, 1.0, 600)])
    row = reports.default_rate(df).first()
    assert (row.loan_count, row.default_count, row.default_rate_pct) == (1, 2, 200.0)
    seg = reports.loan_portfolio_summary(silver.loans_silver(df, AS_OF)).first()
    assert seg.default_rate_pct == 200.0 and seg.portfolio_share_pct == 100.0


def test_high_risk_count_excludes_very_high(spark):
    df = _loans(spark, [(1, "auto", 1.0, "active", dt.date(2024, 1, 5), 1.0, 600),
                        (2, "auto", 1.0, "active", dt.date(2024, 1, 6), 1.0, 500)])
    assert reports.conditional_counts(silver.loans_silver(df, AS_OF)).first().high_risk_count == 1


def test_portfolio_share_null_and_zero_book(spark):
    df = _loans(spark, [(1, "a", 100.0, "x", None, 1.0, 1), (2, "b", 300.0, "x", None, 1.0, 1), (3, "c", None, "x", None, 1.0, 1)])
    shares = {r.loan_type: r.portfolio_share_pct for r in reports.portfolio_share(df).collect()}
    assert shares == {"a": 25.0, "b": 75.0, "c": None}
    zero = _loans(spark, [(1, "a", 0.0, "x", None, 1.0, 1)])
    assert reports.portfolio_share(zero).first().portfolio_share_pct is None


def test_previous_month_skips_gaps_and_puts_undated_first(spark):
    df = _loans(spark, [
        (1, "home", 100.0, "active", dt.date(2024, 1, 3), 1.0, 1),
        (2, "home", 150.0, "active", dt.date(2024, 2, 3), 1.0, 1),
        (3, "home", 75.0, "active", dt.date(2024, 4, 3), 1.0, 1),
        (4, "auto", 50.0, "active", None, 1.0, 1),
        (5, "auto", 100.0, "active", dt.date(2024, 1, 3), 1.0, 1),
    ])
    out = reports.with_month_over_month(reports.monthly_amounts(df))
    got = {(r.loan_type, r.sanction_year_month): (r.prev_month_amount, r.mom_growth_pct) for r in out.collect()}
    assert got[("home", "2024-01")] == (None, 0.0)
    assert got[("home", "2024-02")] == (100.0, 50.0)
    assert got[("home", "2024-04")] == (150.0, -50.0)
    assert got[("auto", None)] == (None, 0.0)
    assert got[("auto", "2024-01")] == (50.0, 100.0)


def test_interest_cost_guard(spark):
    df = spark.createDataFrame(
        [("fd", 0.0, 10.0), ("rd", None, 5.0), ("sv", 100.0, None), ("cu", 200.0, 10.0)],
        "deposit_type string, principal_amount double, interest_earned double",
    )
    got = {r.deposit_type: r.interest_cost_pct for r in reports.interest_cost(df).collect()}
    assert got == {"fd": 0.0, "rd": 0.0, "sv": None, "cu": 5.0}


def test_customer_360_totals_are_not_multiplied(spark):
    # Made-up customers, loans and deposits for the test.
    customers = spark.createDataFrame(
        [(1, "verified", "a@b"), (2, "verified", "c@d")], "customer_id long, kyc_status string, email string"
    )
    loans = spark.createDataFrame(
        [(10, 1, 100.0, "active"), (11, 1, 50.0, "defaulted"), (12, 9, 70.0, "active")],
        "loan_id long, customer_id long, loan_amount double, loan_status string",
    )
    deposits = spark.createDataFrame(
        [(20, 1, 1000.0, 10.0), (21, 1, 2000.0, 20.0), (22, 1, 3000.0, 30.0)],
        "deposit_id long, customer_id long, principal_amount double, interest_earned double",
    )
    out = {r.customer_id: r for r in reports.customer_360(silver.customers_silver(customers), loans, deposits).collect()}
    one, two = out[1], out[2]
    assert (one.loan_count, one.total_sanctioned, one.active_portfolio_value, one.default_count) == (2, 150.0, 100.0, 1)
    assert (one.deposit_count, one.total_principal, one.total_interest) == (3, 6000.0, 60.0)
    assert (two.loan_count, two.total_sanctioned, two.deposit_count, two.total_principal) == (0, 0.0, 0, 0.0)
    assert set(out) == {1, 2}


def test_late_loan_months(spark):
    cutoff = "2026-03-01 00:00:00"
    df = spark.createDataFrame(
        [(1, "home", 10.0, dt.date(2026, 1, 5), dt.datetime(2026, 3, 2)),
         (2, "home", 20.0, dt.date(2026, 1, 9), dt.datetime(2026, 1, 10)),
         (3, "home", 30.0, dt.date(2026, 3, 1), dt.datetime(2026, 3, 2)),
         (4, "home", 40.0, None, dt.datetime(2026, 3, 2))],
        "loan_id long, loan_type string, loan_amount double, sanctioned_date date, ingestion_timestamp timestamp",
    )
    rows = reports.late_loan_months(df, cutoff).collect()
    assert [(r.sanction_year_month, r.late_rows, r.late_amount, r.group_rows) for r in rows] == [("2026-01", 1, 10.0, 2)]


def test_silver_columns_keep_raw_columns(spark, data_root):
    loans = spark.read.parquet(f"{data_root}/sf0.001/loans.parquet")
    out = silver.loans_silver(loans, AS_OF)
    assert out.columns == loans.columns + ["loan_category", "risk_category", "days_since_sanction"]
    assert out.count() == loans.count()
    assert out.filter(F.col("loan_category").isNull() | F.col("risk_category").isNull()).count() == 0


def test_rate_bands_at_their_edges(spark):
    rates = [-0.5, 0.0, 3.99, 4.0, 11.99, 12.0, 19.99, 20.0, None]
    df = spark.createDataFrame([(r,) for r in rates], "interest_rate double")
    got = col_values(df.select(reports.rate_band().alias("b")), "b")
    assert got == ["below_0", "0-4", "0-4", "4-6", "10-12", "12-15", "15-20", "20+", "unknown"]
