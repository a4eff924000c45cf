"""Property tests: pricing against NumPy, field typing against Python, on random inputs."""

import datetime as dt
import math
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from ledgerline.functions.csvtext import typed_field
from ledgerline.operators import pricing

amounts = st.floats(min_value=1000, max_value=5_000_000, allow_nan=False).map(lambda x: round(x, 2))
rates = st.floats(min_value=0, max_value=30, allow_nan=False).map(lambda x: round(x, 2))
tenures = st.sampled_from([1, 6, 12, 24, 36, 60, 120, 180, 240, 360])


def numpy_r2(x):
    return float(np.rint(x * 100) / 100)


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(amounts, rates, tenures), min_size=20, max_size=120))
def test_loan_pricing_matches_numpy(spark, book):
    rows = [(i, p, r, n) for i, (p, r, n) in enumerate(book)]
    df = spark.createDataFrame(rows, "loan_id long, loan_amount double, interest_rate double, tenure_months int")
    got = {r.loan_id: r for r in pricing.price_loan_book(df).collect()}
    for loan_id, p, r, n in rows:
        i = r / 1200
        if r == 0:
            emi = numpy_r2(p / n)
        else:
            g = (1 + i) ** n
            emi = numpy_r2(p * i * g / (g - 1))
        fee = numpy_r2(p * 0.01)
        row = got[loan_id]
        # One cent of leeway where the unrounded value sits on a half cent.
        assert abs(row.emi_amount - emi) <= 0.0100001
        assert row.processing_fee == fee
        assert row.gst_amount == numpy_r2(fee * 0.18)
        assert abs(row.total_payable - numpy_r2(row.emi_amount * n)) <= 1e-9


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(amounts, rates, tenures, st.one_of(st.none(), st.booleans())), min_size=20, max_size=120))
def test_deposit_pricing_matches_numpy(spark, book):
    rows = [(i, p, r, n, w) for i, (p, r, n, w) in enumerate(book)]
    df = spark.createDataFrame(
        rows, "deposit_id long, principal_amount double, interest_rate double, tenure_months int, premature_withdrawal boolean"
    )
    got = {r.deposit_id: r for r in pricing.price_deposit_book(df).collect()}
    for deposit_id, p, r, n, w in rows:
        interest = numpy_r2(p * r * n / 1200)
        row = got[deposit_id]
        assert row.interest_earned == interest
        assert row.maturity_amount == numpy_r2(p + interest)
        assert row.penalty_amount == (numpy_r2(interest * 0.5) if w else 0.0)


texts = st.one_of(
    st.integers(min_value=-(2**70), max_value=2**70).map(str),
    st.floats(allow_nan=False, allow_infinity=False).map(repr),
    st.text(alphabet="0123456789.-+eE ,", min_size=0, max_size=12),
    st.sampled_from(["+-5", "--1", "1e", ".", "-.5", "+.5e-3", "12,50", " 7", "7 ", "9223372036854775808"]),
)


@settings(max_examples=8, deadline=None)
@given(st.lists(texts, min_size=10, max_size=80))
def test_numeric_fields_type_like_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i long, v string")
    out = df.select("i", typed_field(F.col("v"), LongType()).alias("l"), typed_field(F.col("v"), DoubleType()).alias("d"))
    got = {r.i: (r.l, r.d) for r in out.collect()}
    for i, v in enumerate(values):
        as_long, as_double = got[i]
        integer = re.fullmatch(r"[+-]?[0-9]+", v) is not None
        expected_long = int(v) if integer and -(2**63) <= int(v) < 2**63 else None
        assert as_long == expected_long, v
        if as_double is not None:
            assert math.isclose(as_double, float(v), rel_tol=1e-15), v
        elif v.strip() == v:
            with pytest.raises(ValueError):
                float(v)


versions = st.tuples(
    st.one_of(st.none(), st.integers(min_value=1, max_value=6)),  # id, hot id 1 drawn often
    st.integers(min_value=0, max_value=3),  # load order
    st.one_of(st.none(), st.integers(min_value=0, max_value=3)),  # tie-breaker, NULL oldest
    st.sampled_from(["active", "closed", "defaulted", None]),
)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(versions, st.just((1, 3, 2, "active"))), min_size=1, max_size=60))
def test_latest_version_matches_brute_force(spark, rows):
    import datetime as dt

    from ledgerline.operators.current_state import latest_version

    base = dt.datetime(2026, 1, 1)
    data = [
        (i, k, base + dt.timedelta(days=t), None if c is None else base + dt.timedelta(hours=c), s)
        for i, (k, t, c, s) in enumerate(rows)
    ]
    df = spark.createDataFrame(data, "row_no long, loan_id long, ingestion_timestamp timestamp, created_at timestamp, loan_status string")
    got = {r.loan_id: r for r in latest_version(df.drop("row_no"), "loan_id", ["ingestion_timestamp", "created_at"]).collect()}
    best = {}
    for _, k, t, c, s in data:
        if k is None:
            continue
        rank = (t, c is not None, c or base)
        if k not in best or rank > best[k][0]:
            best[k] = (rank, {(t, c, s)})
        elif rank == best[k][0]:
            best[k][1].add((t, c, s))
    assert set(got) == set(best)
    for k, row in got.items():
        assert (row.ingestion_timestamp, row.created_at, row.loan_status) in best[k][1]


keys = st.one_of(st.none(), st.integers(min_value=1, max_value=8), st.just(1))


@settings(max_examples=6, deadline=None)
@given(
    st.lists(keys, min_size=1, max_size=80),
    st.lists(st.integers(min_value=1, max_value=10), min_size=0, max_size=8, unique=True),
    st.sampled_from(["inner", "left", "left_semi", "left_anti"]),
)
def test_skew_safe_joins_equal_plain_joins(spark, large_keys, small_keys, how):
    from ledgerline.operators.joins import join_small

    large = spark.createDataFrame([(i, k) for i, k in enumerate(large_keys)], "row_id long, k long")
    small = spark.createDataFrame([(k, float(k)) for k in small_keys], "k long, v double")
    plain = large.join(small, "k", how)
    got = join_small(large, small, "k", how, ["row_id"], max_rows=-1, buckets=4).select(*plain.columns)
    assert got.exceptAll(plain).count() == 0 and plain.exceptAll(got).count() == 0


texts_for_csv = st.one_of(
    st.none(),
    st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12),
    st.sampled_from(["\x00", "\r", "a,b", '"q"', "", " ", "\n"]),
)
doubles_for_csv = st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False, width=64))
moments = st.one_of(st.none(), st.datetimes(min_value=dt.datetime(1970, 1, 2), max_value=dt.datetime(2100, 1, 1)))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(texts_for_csv, doubles_for_csv, moments), min_size=1, max_size=30))
def test_csv_export_round_trips_exactly(spark, rows):
    from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampType

    from ledgerline.plans import catalog
    from ledgerline.session import new_run_folder

    schema = StructType(
        [StructField("note", StringType()), StructField("amount", DoubleType()), StructField("at", TimestampType())]
    )
    df = spark.createDataFrame(rows, schema)
    path = new_run_folder(spark, "csv-prop")
    catalog.write_csv(df, path)
    back = catalog.read_csv(spark, path, schema)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
