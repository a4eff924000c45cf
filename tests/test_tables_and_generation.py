"""Stored reports, views, CSV round trips, synthetic tables and sketches."""

import datetime as dt
import math
import uuid

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import current_state, quality, sketches
from ledgerline.plans import catalog, jobs
from ledgerline.schemas import LOAN_SCHEMA
from ledgerline.session import DATABASE_CONF, new_run_folder
from ledgerline.sources import synthetic

NOW = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def test_replace_report_is_whole_and_survives_a_failed_refresh(spark):
    run = new_run_folder(spark, "replace")
    db = "replace_" + uuid.uuid4().hex[:8]
    catalog.ensure_database(spark, db)
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    catalog.replace_report(first, "report", db, run)
    second = spark.createDataFrame([(3, "c")], "k int, v string")
    catalog.replace_report(second, "report", db, run)
    assert [tuple(r) for r in spark.table(f"{db}.report").collect()] == [(3, "c")]
    failing = spark.range(5).select(F.col("id").cast("int").alias("k"), F.assert_true(F.col("id") < 3).cast("string").alias("v"))
    with pytest.raises(Exception):
        catalog.replace_report(failing, "report", db, run)
    assert [tuple(r) for r in spark.table(f"{db}.report").collect()] == [(3, "c")]


def test_temporary_view_reads_current_rows(spark):
    df = spark.createDataFrame([(1,)], "x int")
    view = catalog.temporary_view(df, "tv_" + uuid.uuid4().hex[:8])
    assert view.count() == 1


def test_csv_round_trip_keeps_odd_text_nulls_and_microseconds(spark):
    # Made-up loan rows for the test: text with commas, quotes, spaces and a line break.
    rows = [
        (1, 2, ' personal, "big"', 1.0000000000000002, 12.5, 12, None, dt.date(2024, 1, 1), None, "", 700,
         "a\nb", 0.1, 0.018, 3.0, dt.datetime(2024, 1, 1, 0, 0, 0, 1), "lake://x/y.csv", dt.datetime(2026, 1, 1, 1, 2, 3, 999999)),
        (None, None, None, None, None, None, None, None, None, None, None, None, None, None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, LOAN_SCHEMA)
    path = new_run_folder(spark, "csv")
    catalog.write_csv(df, path)
    back = catalog.read_csv(spark, path, LOAN_SCHEMA)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_current_state_merge_is_idempotent_and_stepwise(spark, data_root):
    loans = spark.read.parquet(f"{data_root}/odd/loans.parquet")
    once = current_state.loan_merge(loans)
    twice = current_state.loan_merge(once.unionByName(loans))
    early = loans.filter(F.col("ingestion_timestamp") < "2026-03-01")
    late = loans.filter(~(F.col("ingestion_timestamp") < "2026-03-01"))
    stepwise = current_state.loan_merge(current_state.loan_merge(early).unionByName(late))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.exceptAll(stepwise).count() == 0 and stepwise.exceptAll(once).count() == 0
    assert once.count() == loans.filter("loan_id IS NOT NULL").select("loan_id").distinct().count()


def test_upsert_prefers_landed_versions(spark):
    # Made-up loan versions for the test.
    schema = "loan_id long, customer_id long, loan_status string, created_at timestamp, source_file string, ingestion_timestamp timestamp"
    current = spark.createDataFrame(
        [(1, 5, "active", dt.datetime(2026, 1, 1), "old.csv", dt.datetime(2026, 5, 1)),
         (2, 6, "active", dt.datetime(2026, 1, 1), "old.csv", dt.datetime(2026, 5, 1))], schema)
    landed = spark.createDataFrame(
        [(1, 5, "closed", None, "new1.csv", dt.datetime(2026, 6, 2), 2),
         (1, 5, "defaulted", None, "new2.csv", dt.datetime(2026, 6, 3), 2),
         (None, 5, "closed", None, "new2.csv", dt.datetime(2026, 6, 3), 3)],
        "loan_id long, customer_id long, loan_status string, created_at timestamp, source_file string, modified_at timestamp, line_number int")
    out = {r.loan_id: (r.loan_status, r.source_file) for r in current_state.upsert_loans(current, landed).collect()}
    assert out == {1: ("defaulted", "new2.csv"), 2: ("active", "old.csv")}


def test_duplicate_versions_count_null_equal(spark):
    # Made-up repeated loan rows for the test.
    df = spark.createDataFrame(
        [(1, None, "a", "f1"), (1, None, "a", "f2"), (1, 5.0, "a", "f3"), (2, 1.0, "b", "f1"), (None, 1.0, "c", "f1"), (None, 1.0, "c", "f1")],
        "loan_id long, loan_amount double, loan_type string, source_file string",
    ).withColumn("ingestion_timestamp", F.current_timestamp())
    got = [tuple(r) for r in quality.repeated_ids(df, "loan_id", "loan").collect()]
    assert got == [("loan", 1, 3, 2)]


def test_generators_do_not_depend_on_partitioning(spark):
    for generate in (synthetic.generate_customers, synthetic.generate_loans, synthetic.generate_deposits):
        one = generate(spark, 2000, 7, NOW, num_partitions=1)
        many = generate(spark, 2000, 7, NOW, num_partitions=7)
        assert many.rdd.getNumPartitions() == 7
        assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def _shares(df, column):
    n = df.count()
    return {r[column]: r["count"] / n for r in df.groupBy(column).count().collect()}


def test_generated_distributions(spark):
    cust = synthetic.generate_customers(spark, 10000, 42, NOW)
    assert cust.select("customer_id").distinct().count() == 10000
    for column, weights in [("account_type", synthetic.ACCOUNT_TYPES), ("kyc_status", synthetic.KYC_STATUSES)]:
        shares = _shares(cust, column)
        for value, weight in weights:
            assert abs(shares[value] - weight) < 0.02
    assert abs(_shares(cust, "state")["MH"] - 0.25) < 0.02
    loans = synthetic.generate_loans(spark, 15000, 42, NOW, 10000)
    for value, weight in synthetic.LOAN_TYPES:
        assert abs(_shares(loans, "loan_type")[value] - weight) < 0.02
    mean_amount = loans.agg(F.avg("loan_amount")).first()[0]
    expected = 50000 + 500000 * (math.exp(-0.1) - math.exp(-10))
    assert abs(mean_amount / expected - 1) < 0.03
    assert abs(loans.agg(F.avg("interest_rate")).first()[0] / 12.0 - 1) < 0.03
    assert loans.agg(F.min("customer_id"), F.max("customer_id")).first() == (1, 10000)
    priced = loans.filter("loan_id = 1").first()
    assert priced.processing_fee == round(priced.loan_amount * 0.01, 2) or abs(priced.processing_fee - priced.loan_amount * 0.01) <= 0.005
    deps = synthetic.generate_deposits(spark, 20000, 42, NOW, 10000)
    assert abs(_shares(deps, "premature_withdrawal")[True] - 0.1) < 0.02
    assert deps.filter("NOT premature_withdrawal AND penalty_amount <> 0").count() == 0


def test_generated_owners_come_from_the_customer_table(spark, data_root):
    customers = spark.read.parquet(f"{data_root}/sf0.001/bank_customers.parquet")
    index, k = synthetic.index_customer_ids(customers, new_run_folder(spark, "index"))
    ids = customers.filter("customer_id IS NOT NULL").select("customer_id").distinct()
    assert k == ids.count()
    assert sorted(r._idx for r in index.collect()) == list(range(k))
    loans = synthetic.generate_loans(spark, 3000, 42, NOW, k, index)
    assert loans.count() == 3000
    assert loans.join(ids, "customer_id", "left_anti").count() == 0


def test_sample_files_are_readable_by_the_loads(spark, data_root):
    got = {r.entity: (r.row_count, r.column_count) for r in jobs.generate_sample_files(spark, f"{data_root}/sf0.001").collect()}
    assert got == {"customers": (10000, 15), "loans": (15000, 16), "deposits": (20000, 16)}


def test_sketches_within_their_bounds(spark, data_root):
    loans = spark.read.parquet(f"{data_root}/sf0.01/loans.parquet")
    exact = {r.loan_type: r.n for r in loans.groupBy("loan_type").agg(F.countDistinct("customer_id").alias("n")).collect()}
    for r in sketches.borrower_count_estimate(loans).collect():
        assert abs(r.approx_borrowers - exact[r.loan_type]) <= 0.05 * exact[r.loan_type]
    amounts = {}
    for r in loans.select("loan_type", "loan_amount").collect():
        if r.loan_amount is not None:
            amounts.setdefault(r.loan_type, []).append(r.loan_amount)
    for r in sketches.loan_amount_quantiles(loans).collect():
        values = amounts.get(r.loan_type)
        if not values:
            assert r.p50 is None
            continue
        assert r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            assert abs(sum(x <= v for x in values) / len(values) - q) <= 0.01 + 1 / len(values)


def test_current_state_upsert_rerun_and_steps(spark, data_root):
    customers = spark.read.parquet(f"{data_root}/odd/bank_customers.parquet")
    early = customers.filter(F.col("ingestion_timestamp") < "2026-03-01")
    late = customers.filter(~(F.col("ingestion_timestamp") < "2026-03-01"))
    run = new_run_folder(spark, "upsert")
    db = "upsert_" + uuid.uuid4().hex[:8]
    catalog.ensure_database(spark, db)
    catalog.upsert_current_state(early, current_state.customer_merge, "customers_current", db, run)
    stepwise = catalog.upsert_current_state(late, current_state.customer_merge, "customers_current", db, run)
    before = stepwise.collect()
    rerun = catalog.upsert_current_state(late, current_state.customer_merge, "customers_current", db, run)
    once = current_state.customer_merge(customers)
    assert rerun.exceptAll(once).count() == 0 and once.exceptAll(rerun).count() == 0
    assert sorted(map(tuple, before), key=repr) == sorted(map(tuple, rerun.collect()), key=repr)


def test_named_database_keeps_one_table_per_job(spark, data_root):
    tables, database = f"{data_root}/odd", "lasting_" + uuid.uuid4().hex[:8]
    stored = {
        "deposit_portfolio_summary": jobs.deposit_portfolio_summary,
        "customer_quarantine": jobs.customer_quarantine,
        "loans_current": jobs.loan_merge,
    }
    spark.conf.set(DATABASE_CONF, database)
    try:
        for name, job in stored.items():
            first = sorted(map(tuple, job(spark, tables).collect()), key=repr)
            job(spark, tables)
            assert sorted(map(tuple, spark.table(f"{database}.{name}").collect()), key=repr) == first and first
    finally:
        spark.conf.unset(DATABASE_CONF)
