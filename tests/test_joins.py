"""Size-checked broadcast and salted joins give the plain join's rows."""

import pytest

from ledgerline.operators.joins import join_small


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(spark, how):
    # One hot key holding most rows, a NULL key and keys missing on either side.
    large = spark.createDataFrame(
        [(i, 1 if i % 4 else (i % 7) + 2, f"r{i}") for i in range(400)] + [(1000, None, "n")],
        "row_id long, customer_id long, payload string",
    )
    small = spark.createDataFrame([(1, "hot"), (3, "a"), (5, "b"), (99, "c")], "customer_id long, tag string")
    plain = large.join(small, "customer_id", how)
    for max_rows in (0, 10):
        got = join_small(large, small, "customer_id", how, ["row_id"], max_rows=max_rows, buckets=8)
        assert sorted(got.columns) == sorted(plain.columns)
        got = got.select(*plain.columns)
        assert got.exceptAll(plain).count() == 0 and plain.exceptAll(got).count() == 0


def test_consecutive_positions_match_a_sort(spark):
    from ledgerline.operators.ranking import consecutive_positions
    from ledgerline.session import new_run_folder

    df = spark.range(0, 5000, numPartitions=9).selectExpr("id", "(id * 7919) % 5000 AS k", "id % 3 AS g")
    got = consecutive_positions(df.repartition(5), ["g", "k"], new_run_folder(spark, "positions"))
    rows = sorted(((r.g, r.k), r.position) for r in got.collect())
    assert [p for _, p in rows] == list(range(5000))
