"""The layered datasets declared through a declarative pipelines module.

``define_pipeline(dp, ...)`` declares, on the pipelines module ``dp`` that
the caller passes in (``pyspark.pipelines`` inside a pipeline run), the
same datasets the scheduled refresh builds:

* streaming tables ``customers_bronze``, ``loans_bronze``,
  ``deposits_bronze``, each fed by one append flow over its landing folder
  (``customers_incr_flow``, ``loans_incr_flow``, ``deposit_incr_flow``);
* temporary views ``customers_silver``, ``loans_silver``, ``deposits_silver``;
* materialized views ``loan_portfolio_summary``, ``loan_monthly_trends``,
  ``deposit_portfolio_summary`` and ``customer_360``.

Each definition only builds a lazy DataFrame from this library's
functions; the pipeline runner resolves the names, orders the datasets and
keeps checkpoints and table state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.classify import DateLike
from ..operators import reports, silver
from ..streaming.file_stream import landing_rows_stream
from ..streaming.ingest import FLOWS, MAX_FILES_PER_BATCH


def define_pipeline(
    dp,
    spark: SparkSession,
    landing_root: str,
    as_of: DateLike = None,
    max_files: int = MAX_FILES_PER_BATCH,
) -> list[str]:
    """Declare every dataset on ``dp``; returns the declared names in declaration order."""
    declared: list[str] = []
    root = landing_root.rstrip("/")

    for flow in FLOWS:
        dp.create_streaming_table(name=flow.target)
        declared.append(flow.target)

        def make_flow(flow=flow):
            def load() -> DataFrame:
                return landing_rows_stream(spark, f"{root}/{flow.folder}", flow, max_files)

            load.__name__ = flow.name
            return load

        dp.append_flow(target=flow.target, name=flow.name)(make_flow())
        declared.append(flow.name)

    def customers_silver() -> DataFrame:
        return silver.customers_silver(spark.table("customers_bronze"))

    def loans_silver() -> DataFrame:
        return silver.loans_silver(spark.table("loans_bronze"), as_of)

    def deposits_silver() -> DataFrame:
        return silver.deposits_silver(spark.table("deposits_bronze"), as_of)

    for view in (customers_silver, loans_silver, deposits_silver):
        dp.temporary_view(name=view.__name__)(view)
        declared.append(view.__name__)

    def loan_portfolio_summary() -> DataFrame:
        return reports.loan_portfolio_summary(spark.table("loans_silver"))

    def loan_monthly_trends() -> DataFrame:
        return reports.loan_monthly_trends(spark.table("loans_silver"))

    def deposit_portfolio_summary() -> DataFrame:
        return reports.deposit_portfolio_summary(spark.table("deposits_silver"))

    def customer_360() -> DataFrame:
        return reports.customer_360(
            spark.table("customers_silver"), spark.table("loans_silver"), spark.table("deposits_silver")
        )

    for report in (loan_portfolio_summary, loan_monthly_trends, deposit_portfolio_summary, customer_360):
        dp.materialized_view(name=report.__name__)(report)
        declared.append(report.__name__)
    return declared
