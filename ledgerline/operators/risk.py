"""Risks of the whole book: liquidity, unverified customers and the credit score's power."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.classify import DateLike
from .current_state import customer_merge, deposit_merge, loan_merge
from .history import EXACT


def _date(as_of: DateLike) -> Column:
    return F.current_date() if as_of is None else F.lit(as_of).cast("date")


def _month_number(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def _running(withdrawn: Column, maturity: Column, as_of: Column) -> Column:
    return ~F.coalesce(withdrawn, F.lit(False)) & (maturity > as_of)


def liquidity_gap(loans: DataFrame, deposits: DataFrame, as_of: DateLike) -> DataFrame:
    """Instalments coming in and deposits falling due per month, from the month of ``as_of`` to the last with either.

    An active loan adds its instalment in the month after it was sanctioned and
    subtracts it again after its last one.  Sums of these changes give every
    month, so no instalment is a row of its own.
    """
    today = _date(as_of)
    first = _month_number(today)
    instalment = F.expr(f"try_cast(emi_amount AS {EXACT})")
    paying = loan_merge(loans).filter("loan_status = 'active' AND tenure_months > 0 AND sanctioned_date IS NOT NULL").select(
        instalment.alias("amount"), F.greatest(first, _month_number(F.col("sanctioned_date")) + 1).alias("start"),
        (_month_number(F.col("sanctioned_date")) + 1 + F.col("tenure_months")).alias("stop"),
    )
    nothing = F.lit(0).cast(EXACT)
    entry = lambda month, change, out, renewing, due: F.struct(
        month.alias("month"), change.alias("change"), out.alias("deposits_out"), renewing.alias("renewing"), due.alias("due")
    )
    amount = F.col("amount")
    started = entry(F.col("start"), amount, nothing, nothing, F.col("stop") - 1)
    stopped = entry(F.col("stop"), -amount, nothing, nothing, F.lit(None).cast("int"))
    instalments = paying.filter("amount IS NOT NULL AND stop > start").select(F.inline(F.array(started, stopped)))
    falling_due = deposit_merge(deposits).filter(_running(F.col("premature_withdrawal"), F.col("maturity_date"), today)).select(
        F.expr(f"try_cast(maturity_amount AS {EXACT})").alias("amount"), F.coalesce("auto_renewal", F.lit(False)).alias("renews"),
        _month_number(F.col("maturity_date")).alias("month"),
    )
    due = falling_due.filter("amount IS NOT NULL").select(
        F.inline(F.array(entry(F.col("month"), nothing, F.when(F.col("renews"), nothing).otherwise(amount), F.when(F.col("renews"), amount).otherwise(nothing), F.col("month"))))
    )
    opening = loans.sparkSession.range(1).select(F.inline(F.array(entry(first, nothing, nothing, nothing, first))))
    sums = ("change", "deposits_out", "renewing")
    changes = instalments.unionByName(due).unionByName(opening).groupBy("month").agg(*(F.sum(c).alias(c) for c in sums), F.max("due").alias("due"))
    # From here on there is one row a month at most.
    in_order = Window.partitionBy().orderBy("month")
    standing = changes.select(
        "month", "deposits_out", "renewing", F.sum("change").over(in_order).alias("instalments"),
        F.coalesce(F.lead("month").over(in_order) - 1, F.col("month")).alias("to"), F.max("due").over(Window.partitionBy()).alias("last"),
    )
    months = standing.withColumn("at", F.explode(F.sequence("month", "to"))).filter("at <= last")
    due_now = lambda column: F.when(F.col("at") == F.col("month"), F.col(column)).otherwise(nothing)
    flows = months.select("at", F.col("instalments").alias("in"), due_now("deposits_out").alias("out"), due_now("renewing").alias("renewing"))
    net = F.col("in") - F.col("out")
    return flows.select(
        F.format_string("%04d-%02d", F.floor(F.col("at") / 12), F.col("at") % 12 + 1).alias("month"),
        F.col("in").cast("double").alias("instalments_in"),
        F.col("out").cast("double").alias("deposits_out"),
        F.col("renewing").cast("double").alias("deposits_renewing"),
        net.cast("double").alias("net_flow"),
        F.sum(net).over(Window.partitionBy().orderBy("at")).cast("double").alias("cumulative_flow"),
    )


def unverified_exposure(customers: DataFrame, loans: DataFrame, deposits: DataFrame, as_of: DateLike) -> DataFrame:
    """Customers whose current KYC status is not ``verified`` and who hold active loans or running deposits.

    Loans and deposits are summed per customer together, before the join, so
    that one customer's many products reach it as one row.
    """
    active = loan_merge(loans).filter("loan_status = 'active'").select(
        "customer_id", F.lit(1).alias("loans"), F.col("loan_amount").alias("lent"), F.lit(0).alias("deposits"), F.lit(None).cast("double").alias("held")
    )
    running = deposit_merge(deposits).filter(
        _running(F.col("premature_withdrawal"), F.coalesce("maturity_date", F.lit("9999-12-31").cast("date")), _date(as_of))
    ).select("customer_id", F.lit(0).alias("loans"), F.lit(None).cast("double").alias("lent"), F.lit(1).alias("deposits"), F.col("principal_amount").alias("held"))
    held = active.unionByName(running).filter("customer_id IS NOT NULL").groupBy("customer_id").agg(
        F.sum("loans").alias("active_loans"), F.coalesce(F.sum("lent"), F.lit(0.0)).alias("loan_exposure"),
        F.sum("deposits").alias("running_deposits"), F.coalesce(F.sum("held"), F.lit(0.0)).alias("deposit_balance"),
    )
    unverified = customer_merge(customers).filter("NOT (kyc_status <=> 'verified')").select("customer_id", "kyc_status")
    return unverified.join(held, "customer_id").select(
        "customer_id", "kyc_status", "active_loans", "loan_exposure", "running_deposits", "deposit_balance"
    )


def credit_score_power(loans: DataFrame) -> DataFrame:
    """How well the credit score separates defaulted loans from the others, per loan type.

    ``auc`` is the share of pairs of a defaulted and a sound loan in which the
    defaulted one has the lower score (equal scores count half), ``ks`` the
    largest distance between the two distributions.  Both come from the number
    of loans at each score, so no pair is ever made.
    """
    defaulted = F.col("loan_status") == "defaulted"
    scores = loans.filter("credit_score IS NOT NULL AND loan_status IS NOT NULL").groupBy("loan_type", "credit_score").agg(
        F.count_if(defaulted).alias("bad"), F.count_if(~defaulted).alias("good")
    )
    upward = Window.partitionBy("loan_type").orderBy("credit_score")
    whole = Window.partitionBy("loan_type")
    placed = scores.select(
        "loan_type", "bad", "good", F.sum("bad").over(upward).alias("bad_to"), F.sum("good").over(upward).alias("good_to"),
        F.sum("bad").over(whole).alias("all_bad"), F.sum("good").over(whole).alias("all_good"),
    )
    share = lambda part, all_: F.col(part) / F.expr(f"nullif({all_}, 0)")
    above = (F.col("all_good") - F.col("good_to") + F.col("good") / 2) / F.expr("nullif(all_good, 0)")
    return placed.groupBy("loan_type").agg(
        F.sum("bad").alias("defaulted_count"),
        F.sum("good").alias("sound_count"),
        F.sum(share("bad", "all_bad") * above).alias("auc"),
        F.max(F.abs(share("bad_to", "all_bad") - share("good_to", "all_good"))).alias("ks"),
    )
