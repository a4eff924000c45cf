"""Portfolio measures and reports over the silver views (the gold layer).

Every report is one ``groupBy().agg()`` (partial aggregation before the
shuffle, so a house account holding a large share of rows costs no more
than any other key), optionally followed by a window over the aggregated
rows, whose count is bounded by the number of key combinations and not by
the book size.  Keys are grouped as stored: case and spaces matter and
NULL is a group of its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import classify as C
from ..functions import money as M

LOAN_SEGMENT_KEYS = ["loan_type", "loan_status", "risk_category", "loan_category"]
MONTHLY_KEYS = ["sanction_year_month", "loan_type"]
DEPOSIT_SEGMENT_KEYS = ["deposit_type", "maturity_status"]

ACTIVE = "active"
DEFAULTED = "defaulted"
HIGH_RISK = "high_risk"


def sum_where(condition: Column, amount: str) -> Column:
    """Sum of ``amount`` over matching rows; other rows add 0."""
    return F.sum(F.when(condition, F.col(amount)).otherwise(F.lit(0.0)))


def count_where(condition: Column) -> Column:
    """Rows where ``condition`` is true; never NULL."""
    return F.count(F.when(condition, F.lit(1)))


def _status_is(value: str) -> Column:
    return F.col("loan_status") == value


def loan_segment_measures() -> list[Column]:
    return [
        F.count("loan_id").alias("loan_count"),
        F.sum("loan_amount").alias("total_sanctioned"),
        F.avg("loan_amount").alias("avg_loan_size"),
        sum_where(_status_is(ACTIVE), "loan_amount").alias("active_portfolio_value"),
        F.avg("interest_rate").alias("avg_interest_rate"),
        F.min("interest_rate").alias("min_rate"),
        F.max("interest_rate").alias("max_rate"),
        F.avg("credit_score").alias("avg_credit_score"),
        F.avg("days_since_sanction").alias("avg_loan_age_days"),
        count_where(_status_is(DEFAULTED)).alias("default_count"),
        sum_where(_status_is(DEFAULTED), "loan_amount").alias("default_amount"),
    ]


def loan_segment_stats(loans_silver: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Volume, rate, score, age and default measures per loan segment."""
    return loans_silver.groupBy(*(keys or LOAN_SEGMENT_KEYS)).agg(*loan_segment_measures())


def default_rate_pct() -> Column:
    """Defaults per hundred counted loans; 0 unless some loan has an id."""
    return F.when(F.col("loan_count") > 0, F.col("default_count") / F.col("loan_count") * 100).otherwise(
        F.lit(0.0)
    )


def portfolio_share_pct(total: str = "total_sanctioned") -> Column:
    """A row's percentage of the sum of ``total`` over all rows; NULL for a zero book.

    The window has no partition: it runs over already aggregated rows only.
    """
    book = F.sum(F.col(total)).over(Window.partitionBy())
    return F.try_divide(F.col(total), book) * 100


def loan_portfolio_summary(loans_silver: DataFrame) -> DataFrame:
    """Loan book by product, status, risk and size, with default rate and book share."""
    return loan_segment_stats(loans_silver).withColumns(
        {"default_rate_pct": default_rate_pct(), "portfolio_share_pct": portfolio_share_pct()}
    )


def monthly_sanctions(loans_silver: DataFrame) -> DataFrame:
    """Count, amount, mean rate and high-risk count per sanction month and loan type."""
    with_month = loans_silver.withColumn("sanction_year_month", C.year_month("sanctioned_date"))
    return with_month.groupBy(*MONTHLY_KEYS).agg(
        F.count("loan_id").alias("loans_sanctioned"),
        F.sum("loan_amount").alias("amount_sanctioned"),
        F.avg("interest_rate").alias("avg_rate"),
        count_where(F.col("risk_category") == HIGH_RISK).alias("high_risk_count"),
    )


def monthly_amounts(loans: DataFrame) -> DataFrame:
    """Amount sanctioned per sanction month and loan type."""
    with_month = loans.withColumn("sanction_year_month", C.year_month("sanctioned_date"))
    return with_month.groupBy(*MONTHLY_KEYS).agg(F.sum("loan_amount").alias("amount_sanctioned"))


def previous_month_amount(amount: str = "amount_sanctioned") -> Column:
    """Amount of the preceding month present for the same loan type.

    Months sort ascending with the undated (NULL) month first; missing months
    are not filled, so a gap compares with the last month present.
    """
    by_type = Window.partitionBy("loan_type").orderBy(F.col("sanction_year_month").asc_nulls_first())
    return F.lag(F.col(amount), 1).over(by_type)


def mom_growth_pct(amount: str = "amount_sanctioned", previous: str = "prev_month_amount") -> Column:
    """Percentage change against the previous month present; 0 without a positive one."""
    return M.guarded_pct(F.col(amount) - F.col(previous), previous)


def with_previous_month(monthly: DataFrame) -> DataFrame:
    return monthly.withColumn("prev_month_amount", previous_month_amount())


def with_month_over_month(monthly: DataFrame) -> DataFrame:
    return with_previous_month(monthly).withColumn("mom_growth_pct", mom_growth_pct())


def loan_monthly_trends(loans_silver: DataFrame) -> DataFrame:
    """Monthly sanctions per loan type with the previous month's amount and growth."""
    return with_month_over_month(monthly_sanctions(loans_silver))


def deposit_segment_measures() -> list[Column]:
    return [
        F.count("deposit_id").alias("deposit_count"),
        F.sum("principal_amount").alias("total_principal"),
        F.sum("interest_earned").alias("total_interest"),
        F.sum("maturity_amount").alias("total_maturity_value"),
        F.avg("interest_rate").alias("avg_interest_rate"),
        F.avg("days_to_maturity").alias("avg_days_remaining"),
        sum_where(F.col("auto_renewal"), "principal_amount").alias("auto_renewal_value"),
        count_where(F.col("premature_withdrawal")).alias("premature_withdrawal_count"),
    ]


def deposit_segment_stats(deposits_silver: DataFrame) -> DataFrame:
    """Deposit measures per deposit type and maturity status."""
    return deposits_silver.groupBy(*DEPOSIT_SEGMENT_KEYS).agg(*deposit_segment_measures())


def interest_cost_pct() -> Column:
    return M.guarded_pct("total_interest", "total_principal")


def deposit_portfolio_summary(deposits_silver: DataFrame) -> DataFrame:
    """The maturity ladder: deposit measures by type and status, with interest cost."""
    return deposit_segment_stats(deposits_silver).withColumn("interest_cost_pct", interest_cost_pct())


def conditional_amounts(loans: DataFrame) -> DataFrame:
    """Active and defaulted loan amounts per loan type, zero when none match."""
    return loans.groupBy("loan_type").agg(
        sum_where(_status_is(ACTIVE), "loan_amount").alias("active_amount"),
        sum_where(_status_is(DEFAULTED), "loan_amount").alias("defaulted_amount"),
    )


def conditional_counts(loans_silver: DataFrame) -> DataFrame:
    """Defaulted and high-risk loans per loan type."""
    return loans_silver.groupBy("loan_type").agg(
        count_where(_status_is(DEFAULTED)).alias("defaulted_count"),
        count_where(F.col("risk_category") == HIGH_RISK).alias("high_risk_count"),
    )


def default_rate(loans: DataFrame) -> DataFrame:
    """Share of loans in default by count, per loan type."""
    counts = loans.groupBy("loan_type").agg(
        F.count("loan_id").alias("loan_count"),
        count_where(_status_is(DEFAULTED)).alias("default_count"),
    )
    return counts.withColumn("default_rate_pct", default_rate_pct())


def interest_cost(deposits: DataFrame) -> DataFrame:
    """Full-term interest as a percentage of principal, per deposit type."""
    totals = deposits.groupBy("deposit_type").agg(
        F.sum("principal_amount").alias("total_principal"),
        F.sum("interest_earned").alias("total_interest"),
    )
    return totals.withColumn("interest_cost_pct", interest_cost_pct())


def portfolio_share(loans: DataFrame) -> DataFrame:
    """Each loan type's percentage of the whole sanctioned book."""
    totals = loans.groupBy("loan_type").agg(F.sum("loan_amount").alias("total_sanctioned"))
    return totals.withColumn("portfolio_share_pct", portfolio_share_pct())


def customer_360(customers_silver: DataFrame, loans_silver: DataFrame, deposits_silver: DataFrame) -> DataFrame:
    """Each valid customer row with totals of its loans and deposits.

    Products are aggregated per customer before any join, so a loan is never
    repeated once per deposit and a house account with a large share of the
    products is a single row; the two aggregates (one row per customer each)
    are combined first, then attached to the customer rows.  Should one
    customer row be copied many times, adaptive execution splits its
    partition.  The function neither reads a schema nor runs a job, so a
    declared pipeline can register it.
    """
    loan_totals = loans_silver.groupBy("customer_id").agg(
        F.count("loan_id").alias("loan_count"),
        F.sum("loan_amount").alias("total_sanctioned"),
        sum_where(_status_is(ACTIVE), "loan_amount").alias("active_portfolio_value"),
        count_where(_status_is(DEFAULTED)).alias("default_count"),
    )
    deposit_totals = deposits_silver.groupBy("customer_id").agg(
        F.count("deposit_id").alias("deposit_count"),
        F.sum("principal_amount").alias("total_principal"),
        F.sum("interest_earned").alias("total_interest"),
    )
    totals = loan_totals.join(deposit_totals, "customer_id", "full")
    joined = customers_silver.join(totals, "customer_id", "left")
    zero_counts = {
        c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ("loan_count", "default_count", "deposit_count")
    }
    zero_amounts = {
        c: F.coalesce(F.col(c), F.lit(0.0))
        for c in ("total_sanctioned", "active_portfolio_value", "total_principal", "total_interest")
    }
    return joined.withColumns({**zero_counts, **zero_amounts})


def loan_report_reconciliation(summary: DataFrame, trends: DataFrame) -> DataFrame:
    """Per loan type, whether the segment summary and monthly trends cover the same book."""
    s = summary.groupBy("loan_type").agg(
        F.sum("loan_count").alias("summary_count"), F.sum("total_sanctioned").alias("summary_amount")
    )
    t = trends.groupBy("loan_type").agg(
        F.sum("loans_sanctioned").alias("trends_count"), F.sum("amount_sanctioned").alias("trends_amount")
    )
    joined = s.alias("s").join(t.alias("t"), F.col("s.loan_type").eqNullSafe(F.col("t.loan_type")), "full")
    sa, ta = F.col("summary_amount"), F.col("trends_amount")
    scale = F.greatest(F.abs(sa), F.abs(ta))
    amounts_agree = (sa.isNull() & ta.isNull()) | F.coalesce(F.abs(sa - ta) <= scale * 1e-9, F.lit(False))
    counts_agree = F.coalesce(F.col("summary_count") == F.col("trends_count"), F.lit(False))
    return joined.select(
        F.coalesce(F.col("s.loan_type"), F.col("t.loan_type")).alias("loan_type"),
        F.col("summary_count").cast("bigint"),
        F.col("trends_count").cast("bigint"),
        sa.alias("summary_amount"),
        ta.alias("trends_amount"),
        (counts_agree & amounts_agree).alias("agrees"),
    )


def late_loan_months(loans: DataFrame, cutoff: str | dt.datetime) -> DataFrame:
    """Months of the trend report restated by loan rows loaded at or after ``cutoff``.

    A late row was loaded at or after the cutoff and sanctioned before the
    first day of the cutoff's month; undated rows are never late.  A cutoff
    without a zone is read as UTC, whatever the session's time zone.
    """
    moment = dt.datetime.fromisoformat(cutoff) if isinstance(cutoff, str) else cutoff
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    utc = moment.astimezone(dt.timezone.utc)
    month_start = dt.date(utc.year, utc.month, 1)
    late = (F.col("ingestion_timestamp") >= F.lit(utc)) & (F.col("sanctioned_date") < F.lit(month_start))
    late = F.coalesce(late, F.lit(False))
    with_month = loans.withColumn("sanction_year_month", C.year_month("sanctioned_date"))
    grouped = with_month.groupBy(*MONTHLY_KEYS).agg(
        count_where(late).alias("late_rows"),
        F.sum(F.when(late, F.col("loan_amount"))).alias("late_amount"),
        F.count(F.lit(1)).alias("group_rows"),
    )
    return grouped.filter(F.col("late_rows") > 0)


def loan_vintage_default(loans_silver: DataFrame) -> DataFrame:
    """Default measures per sanction-year cohort (vintage) and loan type.

    Following a vintage over time shows whether newer books default faster
    than older ones; undated loans form a NULL vintage.
    """
    with_year = loans_silver.withColumn("sanction_year", F.year("sanctioned_date"))
    counts = with_year.groupBy("sanction_year", "loan_type").agg(
        F.count("loan_id").alias("loan_count"),
        F.sum("loan_amount").alias("total_sanctioned"),
        count_where(_status_is(DEFAULTED)).alias("default_count"),
        sum_where(_status_is(DEFAULTED), "loan_amount").alias("default_amount"),
    )
    return counts.withColumn("default_rate_pct", default_rate_pct())


def deposit_maturity_calendar(deposits_silver: DataFrame) -> DataFrame:
    """Deposits still to mature, per maturity month and deposit type: what falls due when.

    Only deposits with a maturity date after the run date count; each month
    gives the number of deposits and the principal and maturity value due.
    """
    upcoming = deposits_silver.filter(F.col("days_to_maturity") > 0)
    with_month = upcoming.withColumn("maturity_month", C.year_month("maturity_date"))
    return with_month.groupBy("maturity_month", "deposit_type").agg(
        F.count("deposit_id").alias("deposit_count"),
        F.sum("principal_amount").alias("principal_due"),
        F.sum("maturity_amount").alias("maturity_value_due"),
        count_where(F.col("auto_renewal")).alias("auto_renewal_count"),
    )


def customer_product_mix(customer_view: DataFrame) -> DataFrame:
    """Distinct valid customers by the products they hold: both, loans only, deposits only, none.

    Takes ``customer_360`` rows; a customer repeated in the raw table is
    counted once.
    """
    per_customer = customer_view.groupBy("customer_id").agg(
        F.max("loan_count").alias("loans"),
        F.max("deposit_count").alias("deposits"),
        F.max("total_sanctioned").alias("sanctioned"),
        F.max("total_principal").alias("principal"),
    )
    holding = (
        F.when((F.col("loans") > 0) & (F.col("deposits") > 0), "both")
        .when(F.col("loans") > 0, "loans_only")
        .when(F.col("deposits") > 0, "deposits_only")
        .otherwise("none")
    )
    return per_customer.groupBy(holding.alias("holding")).agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("sanctioned").alias("total_sanctioned"),
        F.sum("principal").alias("total_principal"),
    )


def loan_exposure_by_collateral(loans_silver: DataFrame) -> DataFrame:
    """Exposure per collateral type and risk band, with each cell's share of the active book.

    Separates secured from unsecured lending at each risk level; the share
    window runs over the aggregated cells only.
    """
    cells = loans_silver.groupBy("collateral_type", "risk_category").agg(
        F.count("loan_id").alias("loan_count"),
        F.sum("loan_amount").alias("total_sanctioned"),
        sum_where(_status_is(ACTIVE), "loan_amount").alias("active_portfolio_value"),
        count_where(_status_is(DEFAULTED)).alias("default_count"),
    )
    return cells.withColumn("active_share_pct", portfolio_share_pct("active_portfolio_value"))


# Borrowers listed by the concentration report.
TOP_BORROWERS = 20


def largest_borrowers(loans: DataFrame, top: int = TOP_BORROWERS) -> DataFrame:
    """The ``top`` customers by amount sanctioned, with their share of the whole book.

    Amounts are summed per customer with map-side combining, the top rows
    are taken per partition and merged (no global sort), and the book total
    is a single aggregated number.  Ties are broken by customer id.
    """
    owned = loans.filter(F.col("customer_id").isNotNull())
    per_customer = owned.groupBy("customer_id").agg(
        F.count("loan_id").alias("loan_count"),
        F.sum("loan_amount").alias("total_sanctioned"),
        sum_where(_status_is(ACTIVE), "loan_amount").alias("active_portfolio_value"),
    )
    book = loans.agg(F.sum("loan_amount")).first()[0]
    ranked = per_customer.orderBy(F.col("total_sanctioned").desc_nulls_last(), F.col("customer_id")).limit(top)
    share = F.try_divide(F.col("total_sanctioned"), F.lit(book).cast("double")) * 100
    return ranked.withColumn("book_share_pct", share)


# Keys of the shared loan rollup: every key either loan report groups by.
LOAN_ROLLUP_KEYS = ["loan_type", "loan_status", "risk_category", "loan_category", "sanction_year_month"]


def loan_rollup(loans_silver: DataFrame) -> DataFrame:
    """Additive loan measures at the finest grain both loan reports need.

    One scan of the loan book produces at most (types x statuses x risk
    bands x size bands x months) rows; the segment summary and the monthly
    trends then roll up from it without reading the book again.  Means are
    carried as sums and counts so they can be re-aggregated exactly.
    """
    with_month = loans_silver.withColumn("sanction_year_month", C.year_month("sanctioned_date"))
    return with_month.groupBy(*LOAN_ROLLUP_KEYS).agg(
        F.count("loan_id").alias("ids"),
        F.sum("loan_amount").alias("amount_sum"),
        F.count("loan_amount").alias("amount_n"),
        F.sum("interest_rate").alias("rate_sum"),
        F.count("interest_rate").alias("rate_n"),
        F.min("interest_rate").alias("rate_min"),
        F.max("interest_rate").alias("rate_max"),
        F.sum("credit_score").alias("score_sum"),
        F.count("credit_score").alias("score_n"),
        F.sum("days_since_sanction").alias("age_sum"),
        F.count("days_since_sanction").alias("age_n"),
        sum_where(_status_is(ACTIVE), "loan_amount").alias("active_sum"),
        count_where(_status_is(DEFAULTED)).alias("defaults"),
        sum_where(_status_is(DEFAULTED), "loan_amount").alias("default_sum"),
        count_where(F.col("risk_category") == HIGH_RISK).alias("high_risk"),
    )


def _mean(total: str, n: str) -> Column:
    return F.try_divide(F.sum(total).cast("double"), F.sum(n))


def loan_portfolio_summary_from_rollup(rollup: DataFrame) -> DataFrame:
    """``loan_portfolio_summary`` rolled up from ``loan_rollup``."""
    stats = rollup.groupBy(*LOAN_SEGMENT_KEYS).agg(
        F.sum("ids").alias("loan_count"),
        F.sum("amount_sum").alias("total_sanctioned"),
        _mean("amount_sum", "amount_n").alias("avg_loan_size"),
        F.sum("active_sum").alias("active_portfolio_value"),
        _mean("rate_sum", "rate_n").alias("avg_interest_rate"),
        F.min("rate_min").alias("min_rate"),
        F.max("rate_max").alias("max_rate"),
        _mean("score_sum", "score_n").alias("avg_credit_score"),
        _mean("age_sum", "age_n").alias("avg_loan_age_days"),
        F.sum("defaults").alias("default_count"),
        F.sum("default_sum").alias("default_amount"),
    )
    return stats.withColumns(
        {"default_rate_pct": default_rate_pct(), "portfolio_share_pct": portfolio_share_pct()}
    )


def loan_monthly_trends_from_rollup(rollup: DataFrame) -> DataFrame:
    """``loan_monthly_trends`` rolled up from ``loan_rollup``."""
    monthly = rollup.groupBy(*MONTHLY_KEYS).agg(
        F.sum("ids").alias("loans_sanctioned"),
        F.sum("amount_sum").alias("amount_sanctioned"),
        _mean("rate_sum", "rate_n").alias("avg_rate"),
        F.sum("high_risk").alias("high_risk_count"),
    )
    return with_month_over_month(monthly)


# Interest-rate band edges in percent per year: [0, 4), [4, 6), ... [20, inf).
RATE_BAND_EDGES = [0, 4, 6, 8, 10, 12, 15, 20]


def rate_band(rate: str = "interest_rate") -> Column:
    """Band label such as '8-10' or '20+'; 'below_0' for negative rates and 'unknown' for NULL."""
    r = F.col(rate)
    band = F.when(r.isNull(), "unknown").when(r < RATE_BAND_EDGES[0], "below_0")
    for low, high in zip(RATE_BAND_EDGES, RATE_BAND_EDGES[1:]):
        band = band.when(r < high, f"{low}-{high}")
    return band.otherwise(f"{RATE_BAND_EDGES[-1]}+")


def rate_band_mix(loans: DataFrame, deposits: DataFrame) -> DataFrame:
    """Loans and deposits per interest-rate band: what the book lends and funds at which rates.

    Both books are projected to a few columns and unioned, so one shuffle
    groups them together.
    """
    lending = loans.select(
        F.lit("loan").alias("product"), rate_band().alias("rate_band"),
        F.col("loan_id").alias("product_id"), F.col("loan_amount").alias("amount"), "interest_rate",
    )
    funding = deposits.select(
        F.lit("deposit").alias("product"), rate_band().alias("rate_band"),
        F.col("deposit_id").alias("product_id"), F.col("principal_amount").alias("amount"), "interest_rate",
    )
    return lending.unionByName(funding).groupBy("product", "rate_band").agg(
        F.count("product_id").alias("product_count"),
        F.sum("amount").alias("total_amount"),
        F.avg("interest_rate").alias("avg_rate"),
    )
