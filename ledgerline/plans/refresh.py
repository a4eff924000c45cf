"""One scheduled refresh: load every waiting landing file, then rebuild the reports.

Order matters: all three loads drain before any report is built, the
silver layer stays a set of lazy views, and each report replaces its
stored version whole (see ``catalog.replace_report``), with one run date
for every report of the run.  A run that finds no file committed since the
last refresh, and has the same run date, changes no table.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions.classify import DateLike
from ..operators import reports, silver
from ..streaming.file_stream import run_file_flow
from ..streaming.ingest import FLOWS, CommitLog, Flow, run_load
from .catalog import ensure_database, name_files, published_version, replace_report

@dataclass
class RefreshTargets:
    """Where one deployment keeps its raw tables, commit log and reports."""

    bronze_paths: dict[str, str]  # flow name -> location the loads append to
    commit_log: str
    report_location: str
    database: str
    fmt: str = "parquet"
    flows: tuple[Flow, ...] = field(default=FLOWS)
    # flow name -> further read-only locations of the same raw table (an earlier snapshot)
    base_paths: dict[str, list[str]] = field(default_factory=dict)

    def bronze(self, spark: SparkSession, flow: Flow) -> DataFrame:
        """The whole raw table of ``flow``: loaded rows plus any base locations."""
        return CommitLog(spark, self.commit_log).rows(flow, *self.base_paths.get(flow.name, []))

    def locations(self, spark: SparkSession, flow: Flow) -> list[str]:
        """Where the whole raw table of ``flow`` lies: loaded rows and any base locations."""
        return CommitLog(spark, self.commit_log).locations(flow, *self.base_paths.get(flow.name, []))


def loan_reports(loans_silver: DataFrame, rollup_path: str | None = None) -> dict[str, DataFrame]:
    """The two loan reports; with ``rollup_path`` from one stored rollup, so that the book is scanned once for both."""
    if rollup_path:
        reports.loan_rollup(loans_silver).write.parquet(rollup_path)
        rollup = loans_silver.sparkSession.read.parquet(rollup_path)
        return {
            "loan_portfolio_summary": reports.loan_portfolio_summary_from_rollup(rollup),
            "loan_monthly_trends": reports.loan_monthly_trends_from_rollup(rollup),
        }
    return {
        "loan_portfolio_summary": reports.loan_portfolio_summary(loans_silver),
        "loan_monthly_trends": reports.loan_monthly_trends(loans_silver),
    }


def build_reports(
    customers: DataFrame, loans: DataFrame, deposits: DataFrame, as_of: DateLike, rollup_path: str | None = None
) -> dict[str, DataFrame]:
    """The four report definitions over raw tables, silver inlined as views.

    With ``rollup_path`` the two loan reports roll up from one stored loan
    rollup (one scan of the loan book for both) instead of scanning it each.
    """
    loans_s = silver.loans_silver(loans, as_of)
    deposits_s = silver.deposits_silver(deposits, as_of)
    customers_s = silver.customers_silver(customers)
    return {
        **loan_reports(loans_s, rollup_path),
        "deposit_portfolio_summary": reports.deposit_portfolio_summary(deposits_s),
        "customer_360": reports.customer_360(customers_s, loans_s, deposits_s),
    }


def refresh_reports(spark: SparkSession, targets: RefreshTargets, as_of: DateLike) -> dict[str, int]:
    """Rebuild every report unless nothing changed since the last time; returns row counts per dataset.

    The commit log only grows, so its length says whether a file came since.
    A refresh is noted after its last report, so a failed one is done again.
    """
    notes = f"{targets.report_location.rstrip('/')}/_refreshes"
    loaded = CommitLog(spark, targets.commit_log).read().count()
    state = f"{loaded} files of {targets.commit_log}, as of {as_of}"
    try:
        last = spark.read.parquet(notes).orderBy(F.desc("finished_at")).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        last = None
    published = lambda names: {name: published_version(spark, targets.database, name) for name in names}
    # Another job may have stored its own report under the same name since.
    if last and last["state"] == state and last["versions"] == published(last["versions"]):
        return dict(last["row_counts"])
    counts = rebuild_reports(spark, targets, as_of)
    versions = published(name for name in counts if name not in {flow.target for flow in targets.flows})
    note = spark.createDataFrame([(state, counts, versions)], "state string, row_counts map<string,bigint>, versions map<string,string>")
    note.withColumn("finished_at", F.current_timestamp()).write.mode("append").parquet(notes)
    return counts


def rebuild_reports(spark: SparkSession, targets: RefreshTargets, as_of: DateLike) -> dict[str, int]:
    """Replace every report from the raw tables; returns row counts per written dataset."""
    ensure_database(spark, targets.database)
    bronze = {
        flow.target: name_files(spark, flow.target, targets.database, flow.schema, targets.locations(spark, flow)) for flow in targets.flows
    }
    rollup_path = f"{targets.report_location.rstrip('/')}/_loan_rollup/{uuid.uuid4().hex}"
    definitions = build_reports(
        bronze["customers_bronze"], bronze["loans_bronze"], bronze["deposits_bronze"], as_of, rollup_path
    )
    counts = {name: df.count() for name, df in bronze.items()}
    for name, df in definitions.items():
        # Rows are counted while the report is written, not by reading it back.
        written = Observation(f"{name}_rows")
        counted = df.observe(written, F.count(F.lit(1)).alias("rows"))
        replace_report(counted, name, targets.database, targets.report_location, targets.fmt)
        counts[name] = written.get["rows"]
    return counts


def medallion_refresh(
    spark: SparkSession,
    landing_files: DataFrame,
    landing_lines: DataFrame,
    targets: RefreshTargets,
    as_of: DateLike,
) -> dict[str, int]:
    """Run the table-driven loads, then replace every report if anything changed."""
    log = CommitLog(spark, targets.commit_log)
    for flow in targets.flows:
        run_load(spark, landing_files, landing_lines, log, flow, targets.bronze_paths[flow.name])
    return refresh_reports(spark, targets, as_of)


def refresh_from_landing_folder(
    spark: SparkSession,
    landing_root: str,
    targets: RefreshTargets,
    as_of: DateLike,
    checkpoint_root: str,
    canonical_root: str | None = None,
) -> dict[str, int]:
    """Stream each entity folder below ``landing_root`` into its raw table, then replace every report.

    Each flow keeps its own checkpoint below ``checkpoint_root``; all three
    streams drain before the first report is built.  With ``canonical_root``
    files are recorded under that root instead of ``landing_root`` (for a
    landing area reached through a mount point).
    """
    log = CommitLog(spark, targets.commit_log)
    for flow in targets.flows:
        run_file_flow(
            spark,
            f"{landing_root.rstrip('/')}/{flow.folder}",
            flow,
            targets.bronze_paths[flow.name],
            f"{checkpoint_root.rstrip('/')}/{flow.name}",
            log,
            local_root=landing_root if canonical_root else None,
            canonical_root=canonical_root,
        )
    return refresh_reports(spark, targets, as_of)


#: For the loan and deposit reports: the product, count and amount columns, and the other columns that name a segment.
SEGMENTS = {
    "loan_portfolio_summary": ("loan_type", "loan_count", "total_sanctioned", ("loan_status", "risk_category", "loan_category")),
    "loan_monthly_trends": ("loan_type", "loans_sanctioned", "amount_sanctioned", ("sanction_year_month",)),
    "deposit_portfolio_summary": ("deposit_type", "deposit_count", "total_principal", ("maturity_status",)),
}
SEGMENT_KEYS = ("loan_status", "risk_category", "loan_category", "sanction_year_month", "maturity_status")
SAME_AMOUNT = 0.005  # rupees


def publish_product_reports(loans: DataFrame, deposits: DataFrame, as_of: DateLike, database: str, location: str) -> dict[str, DataFrame]:
    """Replace the loan and deposit reports whole; returns this version of each, which later refreshes leave alone."""
    spark = loans.sparkSession
    definitions = loan_reports(silver.loans_silver(loans, as_of), f"{location.rstrip('/')}/_loan_rollup/{uuid.uuid4().hex}")
    definitions["deposit_portfolio_summary"] = reports.deposit_portfolio_summary(silver.deposits_silver(deposits, as_of))
    for name, report in definitions.items():
        replace_report(report, name, database, location)
    return {name: spark.sql(published_version(spark, database, name)) for name in definitions}


def changed_segments(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Segments that are new in ``after`` or whose count or amount changed, over all reports in ``SEGMENTS``."""
    versions = None
    for time, published in (("before", before), ("after", after)):
        for report, (product, count, amount, keys) in SEGMENTS.items():
            values = F.struct(F.col(count).alias("n"), F.col(amount).alias("amount"))
            nothing = F.lit(None).cast("struct<n:bigint,amount:double>")
            rows = published[report].select(
                F.lit(report).alias("report"), F.col(product).alias("product_type"),
                *(F.col(k) if k in keys else F.lit(None).cast("string").alias(k) for k in SEGMENT_KEYS),
                *((values if t == time else nothing).alias(t) for t in ("before", "after")),
            )
            versions = rows if versions is None else versions.unionByName(rows)
    # Grouping treats NULL keys as equal, which a join would not.
    both = versions.groupBy("report", "product_type", *SEGMENT_KEYS).agg(
        *(F.first(t, ignorenulls=True).alias(t) for t in ("before", "after"))
    )
    same_amount = F.coalesce(
        F.abs(F.col("after.amount") - F.col("before.amount")) <= SAME_AMOUNT, F.col("after.amount").isNull() & F.col("before.amount").isNull()
    )
    changed = both.filter(F.col("before").isNull() | (F.col("after.n") != F.col("before.n")) | ~same_amount)
    return changed.select(
        "report", "product_type", *SEGMENT_KEYS, F.col("before.n").alias("count_before"), F.col("after.n").alias("count_after"),
        F.col("before.amount").alias("amount_before"), F.col("after.amount").alias("amount_after"),
    )
