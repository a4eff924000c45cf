"""Tables that outlast a run: histories, repairs, published reports and declared datasets."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from compare import duckdb_rows, multiset_diff
from ledgerline.operators import history, reports, silver
from ledgerline.plans import catalog, datasets, jobs
from ledgerline.plans.oracle import oracle_queries
from ledgerline.schemas import LOAN_FIELDS, LOAN_SCHEMA, names
from ledgerline.session import DATABASE_CONF, new_run_folder
from ledgerline.streaming import ingest, repair

STORING = ("customer_merge", "loan_upsert_from_landing", "loan_merge", "deposit_merge", "customer_history", "loan_portfolio_summary",
           "refresh_changes", "load_repair", "streaming_table_sink", "medallion_refresh", "table_scan")


@pytest.fixture
def database(spark):
    name = "lasting_" + uuid.uuid4().hex[:8]
    spark.conf.set(DATABASE_CONF, name)
    yield name
    spark.conf.unset(DATABASE_CONF)


def rows(df):
    return sorted(map(repr, df.collect()))


def test_history_loaded_in_steps_is_the_same(spark, data_root, database):
    customers = spark.read.parquet(f"{data_root}/odd/bank_customers.parquet")
    whole = history.customer_versions(customers)
    run = new_run_folder(spark, "steps")
    catalog.ensure_database(spark, database)
    load = lambda part: catalog.update_table(part, history.extend_history, history.customer_versions, "customer_history", database, run)
    times = sorted(r[0] for r in customers.select("ingestion_timestamp").distinct().collect())
    start = dt.datetime(1970, 1, 1)
    for end in (times[len(times) // 3], times[len(times) // 2], times[-1]):
        stepwise = load(customers.filter(F.col("ingestion_timestamp").between(start, end)))
        start = end + dt.timedelta(microseconds=1)
    assert rows(stepwise) == rows(whole.select(*stepwise.columns))
    version = catalog.published_version(spark, database, "customer_history")
    load(customers)
    assert catalog.published_version(spark, database, "customer_history") == version


def test_all_storing_jobs_run_twice_over_two_folders(spark, data_root, database):
    sql = oracle_queries()
    folders = [f"{data_root}/sf0.001", f"{data_root}/odd"]
    for job in ("loan_portfolio_summary", "table_scan"):
        for folder in folders * 2:
            found = getattr(jobs, job)(spark, folder)
            assert multiset_diff([tuple(r) for r in found.collect()], duckdb_rows(folder, sql[job])[1]) == []
    for job in STORING:
        first = getattr(jobs, job)(spark, folders[0])
        content = rows(first) if job not in ("refresh_changes", "load_repair", "streaming_table_sink") else None
        again = getattr(jobs, job)(spark, folders[0])
        if content is not None:
            assert rows(again) == content, job
        elif job == "refresh_changes":
            assert again.isEmpty()  # the first run has taken all waiting files
        elif job == "load_repair":
            assert again.filter(F.col("status").isin(*repair.DAMAGED)).isEmpty()
            assert again.filter("loaded_rows != rows_after").isEmpty()
    assert spark.table(f"{database}.customers_bronze").count() == rows_of(spark, folders[0])["customers_bronze"]


def rows_of(spark, folder):
    return {r.dataset: r.row_count for r in jobs.medallion_refresh(spark, folder).collect()}


def test_a_refresh_without_new_files_changes_no_table(spark, data_root, database):
    folder = f"{data_root}/sf0.001"
    jobs.medallion_refresh(spark, folder).collect()
    reports = ("loan_portfolio_summary", "customer_360")
    before = [catalog.published_version(spark, database, name) for name in reports]
    jobs.medallion_refresh(spark, folder).collect()
    assert [catalog.published_version(spark, database, name) for name in reports] == before


def loan_file(name, ids):
    header = ",".join(names(LOAN_FIELDS))
    return [(name, n + 1, line) for n, line in enumerate([header, *(f"{i},1,home" for i in ids), "", "\r"])]


def test_damaged_files_are_replaced_whole(spark, monkeypatch):
    names_ = ("good", "lost", "short", "doubled", "waiting")
    lines = spark.createDataFrame([line for n, name in enumerate(names_) for line in loan_file(name, range(10 * n, 10 * n + 4))], "file_path string, line_number int, line string")
    now = dt.datetime(2026, 1, 1)
    files = spark.createDataFrame([(name, "loans", f"{name}.csv", now, 9) for name in names_], "file_path string, folder string, file_name string, modified_at timestamp, size_bytes long")
    committed = spark.createDataFrame([("loans_incr_flow", name, now) for name in (*names_[:4], "gone")], ingest.COMMIT_LOG_SCHEMA)
    held = [("good", range(4)), ("short", range(20, 22)), ("doubled", [*range(30, 34)] * 2), ("gone", [99])]
    raw = spark.createDataFrame([(i, *[None] * 15, name, now) for name, ids in held for i in ids], LOAN_SCHEMA)
    table = repair.RepairedTable(spark, new_run_folder(spark, "repairs"), ingest.LOANS_FLOW)

    def stop(*args):
        raise RuntimeError("stopped before the repair was recorded")

    with monkeypatch.context() as patched:
        patched.setattr(ingest.CommitLog, "record_files", stop)
        with pytest.raises(RuntimeError):
            table.repair(files, lines, committed, raw)
    assert rows(table.rows(raw)) == rows(raw)
    states = {r.file_path: r.status for r in table.repair(files, lines, committed, raw).collect()}
    assert states == {"good": "complete", "lost": "missing", "short": "partial", "doubled": "excess", "waiting": "waiting", "gone": "no_source"}
    right = sorted([(i, "good") for i in range(4)] + [(i, n) for n, at in (("lost", 10), ("short", 20), ("doubled", 30)) for i in range(at, at + 4)] + [(99, "gone")])
    assert sorted((r.loan_id, r.source_file) for r in table.rows(raw).collect()) == right
    again = {r.file_path: r.status for r in table.repair(files, lines, committed, raw).collect()}
    assert again == states | {"lost": "complete", "short": "complete", "doubled": "complete"}
    assert sorted((r.loan_id, r.source_file) for r in table.rows(raw).collect()) == right


def test_declaring_reads_nothing_and_order_does_not_matter(spark):
    book = datasets.declare_book(None, {}, "2026-06-01")
    order = [d.name for d in book.in_order()]
    for dataset in book.declared.values():
        assert all(order.index(r) < order.index(dataset.name) for r in dataset.reads)
    missing = datasets.Datasets()

    @missing.temporary_view
    def view(nowhere):
        return nowhere

    with pytest.raises(ValueError, match="nowhere"):
        missing.in_order()


def test_changed_segments_are_the_difference_of_both_reports(spark, data_root):
    folder = f"{data_root}/odd"
    found = {(r.report, r.product_type, r.loan_status, r.risk_category, r.loan_category, r.sanction_year_month, r.maturity_status): r for r in jobs.refresh_changes(spark, folder).collect()}
    waiting = {flow: jobs.ingest_loans(spark, folder) if flow == "loans" else jobs.ingest_deposits(spark, folder) for flow in ("loans", "deposits")}
    for old, name in ((False, "after"), (True, "before")):
        loans, deposits = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("loans", "deposits"))
        if not old:
            loans, deposits = loans.unionByName(waiting["loans"]), deposits.unionByName(waiting["deposits"])
        summary = reports.loan_portfolio_summary(silver.loans_silver(loans, "2026-06-01")).collect()
        ladder = reports.deposit_portfolio_summary(silver.deposits_silver(deposits, "2026-06-01")).collect()
        state = {("loan_portfolio_summary", r.loan_type, r.loan_status, r.risk_category, r.loan_category, None, None): r.loan_count for r in summary}
        state |= {("deposit_portfolio_summary", r.deposit_type, None, None, None, None, r.maturity_status): r.deposit_count for r in ladder}
        for key, row in found.items():
            if key[0] != "loan_monthly_trends":
                assert state.get(key) == row[f"count_{name}"]
        if old:
            before = state
        else:
            after = state
    changed = {key for key, count in after.items() if before.get(key) != count}
    assert changed and changed <= set(found)
