"""Physical plans: no Python in the hot path, filters reach the scan, windows above aggregates."""

from ledgerline.plans import jobs


def plan(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_no_python_evaluation_in_any_report(spark, data_root):
    from ledgerline.operators import reports

    tables = f"{data_root}/sf0.001"
    loans_s, deposits_s = jobs.loans_silver(spark, tables), jobs.deposits_silver(spark, tables)
    definitions = [
        reports.loan_portfolio_summary(loans_s),
        reports.loan_monthly_trends(loans_s),
        reports.deposit_portfolio_summary(deposits_s),
        reports.customer_360(jobs.customers_silver(spark, tables), loans_s, deposits_s),
    ] + [getattr(jobs, name)(spark, tables) for name in ("price_loan_book", "loan_pricing_audit", "typed_csv_scan", "malformed_landing_lines")]
    for df in definitions:
        text = plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_customer_filter_is_pushed_to_the_scan(spark, data_root):
    text = plan(jobs.customers_silver(spark, f"{data_root}/sf0.001"))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line][0]
    assert "IsNotNull(customer_id)" in pushed and "In(kyc_status" in pushed


def test_report_scans_read_only_needed_columns(spark, data_root):
    text = plan(jobs.deposit_portfolio_summary(spark, f"{data_root}/sf0.001"))
    scan = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "nominee_name" not in scan and "source_file" not in scan


def test_book_share_window_runs_after_the_aggregate(spark, data_root):
    from ledgerline.operators import reports

    text = plan(reports.loan_portfolio_summary(jobs.loans_silver(spark, f"{data_root}/sf0.001")))
    window = text.index("Window")
    assert window < text.index("HashAggregate")
    assert "ArrowEvalPython" not in text


def test_no_query_plans_a_cross_product_or_python(spark, data_root):
    import inspect

    tables = f"{data_root}/sf0.001"
    names = [
        n for n, f in inspect.getmembers(jobs, inspect.isfunction)
        if f.__module__ == jobs.__name__ and not n.startswith("_") and n not in ("read", "run_date")
    ]
    assert len(names) >= 73
    for name in names:
        text = plan(getattr(jobs, name)(spark, tables))
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
            assert bad not in text, (name, bad)
