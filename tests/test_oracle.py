"""Every job with oracle SQL returns what the SQL states, on regular and odd tables."""

import pytest

from compare import duckdb_rows, multiset_diff
from ledgerline.plans import jobs
from ledgerline.plans.oracle import oracle_queries

QUERIES = oracle_queries()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_job_matches_sql(spark, data_root, name, scale):
    tables = f"{data_root}/{scale}"
    df = getattr(jobs, name)(spark, tables)
    cols, expected = duckdb_rows(tables, QUERIES[name])
    assert df.columns == cols
    assert multiset_diff([tuple(r) for r in df.collect()], expected) == []
