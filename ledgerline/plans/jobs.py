"""Runnable jobs over a folder of raw tables (``{tables_dir}/{name}.parquet``).

Each job takes ``(spark, tables_dir)`` and returns a DataFrame.  Jobs that
store something (loads, stored reports, quarantine and current-state
tables, exports) write below the session's storage folder
(``ledgerline.storage``, else ``spark.checkpoint.dir``), in a new folder
per run, and return what they stored read back.  Stored tables get their
names in the database ``ledgerline.database`` of the current catalog, where
the next run replaces or updates them; without that setting every run has a
database of its own.

The run date of every date-dependent job is the ``ledgerline.as_of``
setting, else ``SNAPSHOT_RUN_DATE``: the day after the raw-table snapshot
these jobs refresh.  ``ledgerline.late_cutoff`` likewise sets the load
cutoff of ``late_loan_months``.
"""

from __future__ import annotations

import datetime as dt
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import current_state, history, pricing, quality, reports, risk, silver, sketches
from ..schemas import CUSTOMER_FIELDS, DEPOSIT_FIELDS, LOAN_FIELDS, LOAN_SCHEMA
from ..session import AS_OF_CONF, DATABASE_CONF, new_run_folder, storage_root
from ..sources import landing, synthetic
from ..streaming import ingest, repair
from . import catalog, datasets
from . import refresh as refresh_plan

SNAPSHOT_RUN_DATE = "2026-06-01"
LATE_CUTOFF = "2026-03-01 00:00:00"
LATE_CUTOFF_CONF = "ledgerline.late_cutoff"
# The stored raw table that each load continues.
SNAPSHOTS = {
    ingest.CUSTOMERS_FLOW.name: "bank_customers",
    ingest.LOANS_FLOW.name: "loans",
    ingest.DEPOSITS_FLOW.name: "deposits",
}
# Fixed clock of the registered generator jobs, so that reruns give the same rows.
GENERATOR_NOW = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def run_date(spark: SparkSession) -> str:
    return spark.conf.get(AS_OF_CONF, None) or SNAPSHOT_RUN_DATE


def _database(spark: SparkSession, run: str) -> str:
    """The database for the tables of this run, created if missing."""
    database = spark.conf.get(DATABASE_CONF, None) or "ledgerline_" + run.rsplit("-", 1)[-1]
    catalog.ensure_database(spark, database)
    return database


def _lasting_folder(spark: SparkSession, label: str) -> str:
    """The folder that all runs with the configured database share; without one, a folder of this run."""
    database = spark.conf.get(DATABASE_CONF, None)
    return f"{storage_root(spark)}/{database}/{label}" if database else new_run_folder(spark, label)


def _folder_mark(tables_dir: str) -> str:
    """Tells the state kept for one folder of raw tables from that of others."""
    return f"{zlib.crc32(tables_dir.rstrip('/').encode()):08x}"


def _customers(spark, d):
    return read(spark, d, "bank_customers")


def _loans(spark, d):
    return read(spark, d, "loans")


def _deposits(spark, d):
    return read(spark, d, "deposits")


def _landing(spark, d):
    return read(spark, d, "landing_files"), read(spark, d, "landing_lines")


def _loans_silver(spark, d):
    return silver.loans_silver(_loans(spark, d), run_date(spark))


def _deposits_silver(spark, d):
    return silver.deposits_silver(_deposits(spark, d), run_date(spark))


# Silver views and their building blocks.


def customers_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw customer rows that pass the id and exact KYC checks, with their email domain."""
    return silver.customers_silver(_customers(spark, tables_dir))


def loans_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw loan row with size band, credit-risk band and days since sanction."""
    return _loans_silver(spark, tables_dir)


def deposits_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw deposit row with days to maturity, maturity status and one year's interest."""
    return _deposits_silver(spark, tables_dir)


def valid_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw customer row flagged valid or not (id present, KYC status exactly allowed)."""
    return silver.flag_valid_customers(_customers(spark, tables_dir))


def email_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw customer's email domain as written, for contact-data checks."""
    return silver.with_email_domain(_customers(spark, tables_dir))


def loan_size_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each loan's size band (small, medium, large) from its sanctioned amount."""
    return silver.loan_size_bands(_loans(spark, tables_dir))


def credit_risk_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each loan's credit-risk band from the borrower's score."""
    return silver.credit_risk_bands(_loans(spark, tables_dir))


def loan_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days since each loan was sanctioned, as of the run date."""
    return silver.loan_ages(_loans(spark, tables_dir), run_date(spark))


def days_to_maturity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days until each deposit matures, as of the run date."""
    return silver.deposit_days_to_maturity(_deposits(spark, tables_dir), run_date(spark))


def maturity_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each deposit as matured, maturing within 30 days, or active."""
    return silver.deposit_maturity_status(_deposits(spark, tables_dir), run_date(spark))


def annual_interest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One year of simple interest on each deposit's principal."""
    return silver.deposit_annual_interest(_deposits(spark, tables_dir))


def sanction_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each loan's sanction month as sortable 'yyyy-MM' text."""
    return silver.sanction_months(_loans(spark, tables_dir))


def customer_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected customer rows, written to a quarantine table and read back."""
    return _stored_report(spark, "customer_quarantine", silver.customer_quarantine(_customers(spark, tables_dir)))


# Pricing.


def loan_emi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each loan's monthly instalment recomputed from amount, rate and tenure."""
    return pricing.loan_emi(_loans(spark, tables_dir))


def processing_fee(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each loan's processing fee recomputed as 1% of the amount."""
    return pricing.loan_processing_fee(_loans(spark, tables_dir))


def fee_tax(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tax at 18% on each loan's stored processing fee."""
    return pricing.loan_fee_tax(_loans(spark, tables_dir))


def total_payable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All instalments of each loan from its stored instalment."""
    return pricing.loan_total_payable(_loans(spark, tables_dir))


def deposit_interest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each deposit's full-term simple interest, recomputed."""
    return pricing.deposit_term_interest(_deposits(spark, tables_dir))


def maturity_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each deposit's amount due at maturity from its stored interest."""
    return pricing.deposit_maturity_amount(_deposits(spark, tables_dir))


def withdrawal_penalty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each deposit's early-withdrawal penalty from its stored interest."""
    return pricing.deposit_withdrawal_penalty(_deposits(spark, tables_dir))


def price_loan_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Instalment, fee, tax and total payable recomputed for the whole loan book."""
    return pricing.price_loan_book(_loans(spark, tables_dir))


def price_deposit_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interest, maturity amount and penalty recomputed for the whole deposit book."""
    return pricing.price_deposit_book(_deposits(spark, tables_dir))


def loan_pricing_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loan rows whose stored prices disagree with recomputed pricing, one row per column."""
    return pricing.loan_pricing_audit(_loans(spark, tables_dir))


def deposit_pricing_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deposit rows whose stored prices disagree with recomputed pricing, one row per column."""
    return pricing.deposit_pricing_audit(_deposits(spark, tables_dir))


# Measures and reports.


def _stored_report(spark: SparkSession, name: str, report: DataFrame) -> DataFrame:
    """Store ``report`` under ``name`` (replacing any earlier version whole) and read it back."""
    run = new_run_folder(spark, name)
    return catalog.replace_report(report, name, _database(spark, run), run)


def loan_segment_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loan measures per product, status, risk and size segment."""
    return reports.loan_segment_stats(_loans_silver(spark, tables_dir))


def loan_portfolio_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loan book split by product, status, risk and size, with default rate and book share, stored."""
    report = reports.loan_portfolio_summary(_loans_silver(spark, tables_dir))
    return _stored_report(spark, "loan_portfolio_summary", report)


def monthly_sanctions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans sanctioned per month and loan type: count, amount, mean rate, high-risk count."""
    return reports.monthly_sanctions(_loans_silver(spark, tables_dir))


def loan_monthly_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sanctions per loan type with the previous month's amount and growth, stored."""
    report = reports.loan_monthly_trends(_loans_silver(spark, tables_dir))
    return _stored_report(spark, "loan_monthly_trends", report)


def previous_month_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount sanctioned per month and loan type with the previous month present."""
    return reports.with_previous_month(reports.monthly_amounts(_loans(spark, tables_dir)))


def month_over_month_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month growth of the amount sanctioned per loan type."""
    return reports.with_month_over_month(reports.monthly_amounts(_loans(spark, tables_dir)))


def deposit_segment_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deposit measures per deposit type and maturity status."""
    return reports.deposit_segment_stats(_deposits_silver(spark, tables_dir))


def deposit_portfolio_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deposit maturity ladder with interest cost per type and status, stored."""
    return _stored_report(
        spark, "deposit_portfolio_summary", reports.deposit_portfolio_summary(_deposits_silver(spark, tables_dir))
    )


def conditional_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active and defaulted loan amounts per loan type."""
    return reports.conditional_amounts(_loans(spark, tables_dir))


def conditional_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Defaulted and high-risk loan counts per loan type."""
    return reports.conditional_counts(_loans_silver(spark, tables_dir))


def default_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of loans in default by count, per loan type."""
    return reports.default_rate(_loans(spark, tables_dir))


def interest_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full-term interest as a percentage of principal, per deposit type."""
    return reports.interest_cost(_deposits(spark, tables_dir))


def portfolio_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each loan type's percentage of the whole sanctioned book."""
    return reports.portfolio_share(_loans(spark, tables_dir))


def customer_360(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid customer row with totals of its loans and deposits, stored."""
    return _stored_report(spark, "customer_360", _customer_view(spark, tables_dir))


def _customer_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    as_of = run_date(spark)
    return reports.customer_360(
        silver.customers_silver(_customers(spark, tables_dir)),
        silver.loans_silver(_loans(spark, tables_dir), as_of),
        silver.deposits_silver(_deposits(spark, tables_dir), as_of),
    )


def loan_report_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the segment summary and the monthly trends cover the same loans, per type."""
    loans_s = _loans_silver(spark, tables_dir)
    return reports.loan_report_reconciliation(
        reports.loan_portfolio_summary(loans_s), reports.loan_monthly_trends(loans_s)
    )


def late_loan_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend months restated by loan rows loaded at or after the cutoff."""
    cutoff = spark.conf.get(LATE_CUTOFF_CONF, None) or LATE_CUTOFF
    return reports.late_loan_months(_loans(spark, tables_dir), cutoff)


# Sketches.


def borrower_count_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct borrowers per loan type (HyperLogLog++ sketch)."""
    return sketches.borrower_count_estimate(_loans(spark, tables_dir))


def loan_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of loan amount per loan type."""
    return sketches.loan_amount_quantiles(_loans(spark, tables_dir))


# Data quality and current state.


def duplicate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer, loan and deposit ids held by several raw rows, with distinct versions."""
    return quality.duplicate_records(
        _customers(spark, tables_dir), _loans(spark, tables_dir), _deposits(spark, tables_dir)
    )


def orphan_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans and deposits without a valid customer, which the customer view leaves out."""
    return quality.orphan_products(
        _loans(spark, tables_dir), _deposits(spark, tables_dir), _customers(spark, tables_dir)
    )


def _upsert_current_state(spark: SparkSession, label: str, rows: DataFrame, merge) -> DataFrame:
    run = new_run_folder(spark, label)
    return catalog.upsert_current_state(rows, merge, label, _database(spark, run), run)


def customer_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert every raw customer row into the current-state table and read it back."""
    rows = _customers(spark, tables_dir)
    return _upsert_current_state(spark, "customers_current", rows, current_state.customer_merge)


def loan_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert every raw loan row into the current-state table and read it back."""
    return _upsert_current_state(spark, "loans_current", _loans(spark, tables_dir), current_state.loan_merge)


def deposit_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert every raw deposit row into the current-state table and read it back."""
    rows = _deposits(spark, tables_dir)
    return _upsert_current_state(spark, "deposits_current", rows, current_state.deposit_merge)


def loan_upsert_from_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the waiting loan files into the current loans, then record them as committed.

    The merged state is stored before the files are recorded; a restart
    after a failure in between applies the same versions again, which
    changes nothing.
    """
    files, lines = _landing(spark, tables_dir)
    run = new_run_folder(spark, "loan_upsert")
    log = ingest.CommitLog(spark, f"{run}/commit_log").create(read(spark, tables_dir, "ingested_files"))
    # The files taken now are fixed before anything is recorded, so recording cannot change them.
    ingest.waiting_files(files, log.read(), ingest.LOANS_FLOW).select("file_path", "modified_at").write.parquet(
        f"{run}/landed_files"
    )
    waiting = spark.read.parquet(f"{run}/landed_files")
    waiting_lines = landing.lines_of(lines, waiting, "inner")
    parsed = landing.parse_lines(waiting_lines, LOAN_FIELDS, keep=("modified_at",))
    clock = dt.datetime.now(dt.timezone.utc)
    landed = parsed.withColumnRenamed("file_path", "source_file")
    state = current_state.upsert_loans(_loans(spark, tables_dir), landed, F.lit(clock))
    stored = catalog.replace_report(state, "loans_current", _database(spark, run), run)
    log.record_files(ingest.LOANS_FLOW, waiting, clock)
    return stored.drop("ingestion_timestamp")


# Landing files and loads.


def typed_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of the loans landing folder typed by position, bad values NULL."""
    files, lines = _landing(spark, tables_dir)
    return landing.parse_folder(files, lines, "loans")


def ingest_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each deposit landing line's id with its source file and load time."""
    files, lines = _landing(spark, tables_dir)
    parsed = landing.parse_folder(files, lines, "deposits")
    return parsed.select(
        "deposit_id",
        F.col("file_path").alias("source_file"),
        "line_number",
        F.current_timestamp().alias("ingestion_timestamp"),
    )


def malformed_landing_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing lines with a wrong field count or an unreadable value."""
    return landing.malformed_lines(*_landing(spark, tables_dir))


def landing_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each landing file's header names its folder's columns in order."""
    return landing.header_check(*_landing(spark, tables_dir))


def rate_limited_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The waiting loan files cut into oldest-first micro-batches of at most 50."""
    files = read(spark, tables_dir, "landing_files")
    committed = read(spark, tables_dir, "ingested_files")
    waiting = ingest.waiting_files(files, committed, ingest.LOANS_FLOW)
    plan = ingest.plan_batches(waiting, new_run_folder(spark, "rate_limited_ingest"))
    return plan.select("file_path", "batch_index")


def checkpoint_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load, the landing files it must still take after a stop."""
    files = read(spark, tables_dir, "landing_files")
    return ingest.all_waiting_files(files, read(spark, tables_dir, "ingested_files"))


def _table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _load(spark: SparkSession, tables_dir: str, flow: ingest.Flow, base: str | None, runs: int = 1) -> DataFrame:
    """Run ``flow``'s load ``runs`` times; the raw table is the ``base`` snapshot plus what it appends.

    The snapshot is read in place, never copied: loads only append, to a
    location of this run.
    """
    files, lines = _landing(spark, tables_dir)
    run = new_run_folder(spark, flow.name)
    log = ingest.CommitLog(spark, f"{run}/commit_log").create(read(spark, tables_dir, "ingested_files"))
    target = f"{run}/{flow.target}"
    for _ in range(runs):
        ingest.run_load(spark, files, lines, log, flow, target)
    return catalog.name_files(
        spark, flow.target, _database(spark, run), flow.schema, log.locations(flow, *([_table_path(tables_dir, base)] if base else []))
    )


def ingest_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the customers load appends to an empty raw table."""
    return _load(spark, tables_dir, ingest.CUSTOMERS_FLOW, None)


def ingest_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the loans load appends to an empty raw table from its waiting files."""
    return _load(spark, tables_dir, ingest.LOANS_FLOW, None)


def ingest_deposits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the deposits load appends to an empty raw table from its waiting files."""
    return _load(spark, tables_dir, ingest.DEPOSITS_FLOW, None)


def streaming_table_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored raw customer table after the customer stream has drained into it."""
    return _load(spark, tables_dir, ingest.CUSTOMERS_FLOW, "bank_customers")


def incremental_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per source file after running the loans load twice over the raw loans table."""
    table = _load(spark, tables_dir, ingest.LOANS_FLOW, "loans", runs=2)
    return table.groupBy("source_file").agg(F.count(F.lit(1)).alias("row_count"))


def medallion_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every waiting file behind the raw tables, rebuild the reports if that changed anything, count rows.

    With a configured database, the next run over the same tables continues
    from this one's commit log.
    """
    files, lines = _landing(spark, tables_dir)
    reports_folder = _lasting_folder(spark, "medallion_refresh")
    run = f"{reports_folder}/{_folder_mark(tables_dir)}"
    targets = refresh_plan.RefreshTargets(
        bronze_paths={flow.name: f"{run}/{flow.target}" for flow in ingest.FLOWS},
        commit_log=f"{run}/commit_log",
        report_location=f"{reports_folder}/reports",
        database=_database(spark, reports_folder),
        base_paths={name: [_table_path(tables_dir, table)] for name, table in SNAPSHOTS.items()},
    )
    log = ingest.CommitLog(spark, targets.commit_log)
    if not log.exists():
        log.create(read(spark, tables_dir, "ingested_files"))
    counts = refresh_plan.medallion_refresh(spark, files, lines, targets, run_date(spark))
    return spark.createDataFrame(sorted(counts.items()), "dataset string, row_count bigint")


def load_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare every file with its rows in the raw tables, put damaged ones right, and count rows again."""
    files, lines = _landing(spark, tables_dir)
    committed = read(spark, tables_dir, "ingested_files")
    place = f"{_lasting_folder(spark, 'load_repair')}/{_folder_mark(tables_dir)}"
    parts = []
    for flow in ingest.FLOWS:
        raw = read(spark, tables_dir, SNAPSHOTS[flow.name])
        table = repair.RepairedTable(spark, f"{place}/{flow.target}", flow)
        states = table.repair(files, lines, committed, raw)
        after = table.rows(raw).groupBy(F.col("source_file").alias("file_path")).agg(F.count(F.lit(1)).alias("after"))
        parts.append(
            states.join(after, "file_path", "left").select(
                F.lit(flow.name).alias("flow"), "file_path", "recorded", "expected_rows", "loaded_rows", "status",
                F.coalesce("after", F.lit(0)).alias("rows_after"),
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def refresh_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the loan and deposit reports, load the waiting files, publish again: the segments that changed."""
    files, lines = _landing(spark, tables_dir)
    place = f"{_lasting_folder(spark, 'refresh_changes')}/{_folder_mark(tables_dir)}"
    database, as_of = _database(spark, new_run_folder(spark, "refresh_changes")), run_date(spark)
    log = ingest.CommitLog(spark, f"{place}/commit_log")
    if not log.exists():
        log.create(read(spark, tables_dir, "ingested_files"))
    flows = (ingest.LOANS_FLOW, ingest.DEPOSITS_FLOW)
    raw = lambda: [log.rows(flow, _table_path(tables_dir, SNAPSHOTS[flow.name])) for flow in flows]
    before = refresh_plan.publish_product_reports(*raw(), as_of, database, place)
    for flow in flows:
        ingest.run_load(spark, files, lines, log, flow, f"{place}/{flow.target}")
    after = refresh_plan.publish_product_reports(*raw(), as_of, database, place)
    return refresh_plan.changed_segments(before, after)


def declared_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declare the raw tables, views and reports, build them in order, and show what each reads and holds."""
    sources = {"customers": "bank_customers", "loans": "loans", "deposits": "deposits"}
    book = datasets.declare_book(spark, {name: _table_path(tables_dir, table) for name, table in sources.items()}, run_date(spark))
    run = new_run_folder(spark, "declared_datasets")
    # Streaming tables keep growing under their names, so every run over given snapshots has a database of its own.
    database = "ledgerline_" + run.rsplit("-", 1)[-1]
    catalog.ensure_database(spark, database)
    counts = {name: rows.count() for name, rows in book.build(spark, database, run).items()}
    rows = [(d.name, d.kind, read_, counts[d.name]) for d in book.declared.values() for read_ in d.reads or (None,)]
    return spark.createDataFrame(rows, "dataset string, kind string, reads string, row_count bigint")


# Named datasets and files.


def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deposits table read by name from a catalog database over ``tables_dir``."""
    database = _database(spark, new_run_folder(spark, "scan"))
    catalog.register_parquet_tables(spark, tables_dir, ["deposits"], database)
    return catalog.table_scan(spark, "deposits", database)


def temporary_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched loans read back through the temporary view ``loans_silver``."""
    return catalog.temporary_view(_loans_silver(spark, tables_dir), "loans_silver")


def materialized_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deposit ladder stored under its name and read back after a refresh."""
    return deposit_portfolio_summary(spark, tables_dir)


def csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export loans as CSV and read the files back with the loans schema."""
    path = new_run_folder(spark, "csv_export")
    catalog.write_csv(_loans(spark, tables_dir), path)
    return catalog.read_csv(spark, path, LOAN_SCHEMA)


# Synthetic data.


def _generator_customers(spark: SparkSession, tables_dir: str):
    path = new_run_folder(spark, "customer_index")
    return synthetic.index_customer_ids(_customers(spark, tables_dir), path)


def generate_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Synthetic customers with the raw table's column types."""
    rows = synthetic.generate_customers(spark, synthetic.DEFAULT_CUSTOMERS, synthetic.DEFAULT_SEED, GENERATOR_NOW)
    return synthetic.typed_like(rows, _customers(spark, tables_dir))


def generate_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Synthetic loans owned by the raw table's customer ids."""
    index, k = _generator_customers(spark, tables_dir)
    return synthetic.generate_loans(
        spark, synthetic.DEFAULT_LOANS, synthetic.DEFAULT_SEED, GENERATOR_NOW, k, index
    )


def generate_deposits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Synthetic deposits owned by the raw table's customer ids."""
    index, k = _generator_customers(spark, tables_dir)
    return synthetic.generate_deposits(
        spark, synthetic.DEFAULT_DEPOSITS, synthetic.DEFAULT_SEED, GENERATOR_NOW, k, index
    )


def generate_sample_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the three sample CSV folders and count what the loads read back from them."""
    root = new_run_folder(spark, "sample_files")
    synthetic.generate_sample_files(spark, root, synthetic.DEFAULT_SEED, GENERATOR_NOW, like=_customers(spark, tables_dir))
    files, lines = landing.read_landing_folder(spark, root)
    widths = {"customers": len(CUSTOMER_FIELDS), "loans": len(LOAN_FIELDS), "deposits": len(DEPOSIT_FIELDS)}
    parts = []
    for entity, width in widths.items():
        rows = landing.parse_folder(files, lines, entity)
        parts.append(
            rows.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(entity).alias("entity"), "row_count", F.lit(width).alias("column_count")
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Further portfolio and quality views.


def loan_vintage_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default measures per sanction-year cohort and loan type."""
    return reports.loan_vintage_default(_loans_silver(spark, tables_dir))


def deposit_maturity_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deposits still to mature per maturity month and type: what falls due when."""
    return reports.deposit_maturity_calendar(_deposits_silver(spark, tables_dir))


def customer_product_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct valid customers by the products they hold."""
    return reports.customer_product_mix(_customer_view(spark, tables_dir))


def kyc_status_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw KYC spellings with row counts and whether they, or their plain form, pass."""
    return quality.kyc_status_variants(_customers(spark, tables_dir))


def loan_exposure_by_collateral(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exposure per collateral type and risk band with each cell's share of the active book."""
    return reports.loan_exposure_by_collateral(_loans_silver(spark, tables_dir))


def largest_borrowers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 customers with the most sanctioned and their share of the book."""
    return reports.largest_borrowers(_loans(spark, tables_dir))


def rate_band_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans and deposits per interest-rate band, comparing lending with funding rates."""
    return reports.rate_band_mix(_loans(spark, tables_dir), _deposits(spark, tables_dir))


# The book over time, and its risks.


def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each customer with its period, kept in the stored table ``customer_history``."""
    run = new_run_folder(spark, "customer_history")
    return catalog.update_table(
        _customers(spark, tables_dir), history.extend_history, history.customer_versions, "customer_history", _database(spark, run), run
    )


def loan_book_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loan book at every month-end as it was known then."""
    return history.loan_book_history(_loans(spark, tables_dir))


def loan_status_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How loans move from one status to the next, and how fast."""
    return history.loan_status_migration(_loans(spark, tables_dir))


def liquidity_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Instalments in, deposits out and what is left over, month by month from the run date on."""
    return risk.liquidity_gap(_loans(spark, tables_dir), _deposits(spark, tables_dir), run_date(spark))


def unverified_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers without a verified KYC status who hold active loans or running deposits."""
    return risk.unverified_exposure(_customers(spark, tables_dir), _loans(spark, tables_dir), _deposits(spark, tables_dir), run_date(spark))


def credit_score_power(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the credit score tells defaulted loans from the others, per loan type."""
    return risk.credit_score_power(_loans(spark, tables_dir))
