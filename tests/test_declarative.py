"""Stream-parsed rows, the streaming-table sink and the declared datasets."""

import os

from compare import multiset_diff
from pyspark.sql import functions as F

from ledgerline.operators import reports, silver
from ledgerline.plans.declarative import define_pipeline
from ledgerline.schemas import expected_header
from ledgerline.session import new_run_folder
from ledgerline.sources import landing
from ledgerline.streaming import ingest
from ledgerline.streaming.file_stream import append_to_table, landing_rows_stream


def write(path, lines):
    """Write a made-up landing file for the test."""
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as fh:
        fh.write("".join(line + "\n" for line in lines))


def test_stream_parsed_rows_reach_a_streaming_table(spark, tmp_path):
    root = tmp_path / "landing"
    header = expected_header("loans")
    # Made-up loan lines, one unparsable amount and one short line.
    write(str(root / "loans" / "a.csv"), [header, "1,5,home,1000.0,9.5,12", "2,5,auto,N/A"])
    write(str(root / "loans" / "b.txt"), [header, "3,6,home,2500.5"])
    run = new_run_folder(spark, "to-table")
    table = "stream_loans_" + os.path.basename(run).replace("-", "_")
    stream = landing_rows_stream(spark, str(root / "loans"), ingest.LOANS_FLOW, max_files=1)
    append_to_table(stream, table, f"{run}/ckpt", path=f"{run}/table")
    append_to_table(landing_rows_stream(spark, str(root / "loans"), ingest.LOANS_FLOW), table, f"{run}/ckpt")
    got = spark.table(table)
    assert got.count() == 3
    files, lines = landing.read_landing_folder(spark, str(root))
    parsed = landing.parse_folder(files, lines, "loans").drop("line_number")
    assert got.drop("ingestion_timestamp").withColumnRenamed("source_file", "file_path").select(*parsed.columns).exceptAll(parsed).count() == 0
    assert got.filter(F.col("ingestion_timestamp").isNull()).count() == 0


class RecordingPipelines:
    """Stands in for a pipelines module: records every declaration and its function."""

    def __init__(self):
        self.datasets = {}

    def create_streaming_table(self, name):
        self.datasets[name] = ("streaming_table", None)

    def _register(self, kind, key):
        def decorate(fn):
            self.datasets[key(fn)] = (kind, fn)
            return fn

        return decorate

    def append_flow(self, target, name=None):
        return self._register("append_flow", lambda fn: name or fn.__name__)

    def temporary_view(self, name=None):
        return self._register("temporary_view", lambda fn: name or fn.__name__)

    def materialized_view(self, name=None):
        return self._register("materialized_view", lambda fn: name or fn.__name__)


def test_declared_datasets_build_the_reports(spark, data_root, tmp_path, monkeypatch):
    dp = RecordingPipelines()
    names = define_pipeline(dp, spark, str(tmp_path / "landing"), as_of="2026-06-01")
    assert names[:6] == ["customers_bronze", "customers_incr_flow", "loans_bronze", "loans_incr_flow",
                         "deposits_bronze", "deposit_incr_flow"]
    kinds = {n: k for n, (k, _) in dp.datasets.items()}
    assert kinds["loans_silver"] == "temporary_view" and kinds["customer_360"] == "materialized_view"
    tables = f"{data_root}/sf0.001"
    for bronze, raw in (("customers_bronze", "bank_customers"), ("loans_bronze", "loans"), ("deposits_bronze", "deposits")):
        spark.read.parquet(f"{tables}/{raw}.parquet").createOrReplaceTempView(bronze)
    for view in ("customers_silver", "loans_silver", "deposits_silver"):
        dp.datasets[view][1]().createOrReplaceTempView(view)
    loans_s = silver.loans_silver(spark.read.parquet(f"{tables}/loans.parquet"), "2026-06-01")
    declared = dp.datasets["loan_portfolio_summary"][1]()
    direct = reports.loan_portfolio_summary(loans_s)
    assert multiset_diff([tuple(r) for r in declared.collect()], [tuple(r) for r in direct.collect()]) == []
    assert dp.datasets["customer_360"][1]().count() == dp.datasets["customers_silver"][1]().count()

    # While datasets register, a pipeline allows neither schemas nor actions.
    def forbidden(*_):
        raise AssertionError("not allowed while a pipeline registers its datasets")

    with monkeypatch.context() as patch:
        for name in ("columns", "schema", "dtypes"):
            patch.setattr(type(declared), name, property(forbidden))
        for name in ("isEmpty", "count", "collect", "first"):
            patch.setattr(type(declared), name, forbidden)
        for kind, define in dp.datasets.values():
            if kind in ("temporary_view", "materialized_view"):
                define()


def test_splittable_stream_matches_whole_file_parsing(spark, tmp_path):
    from ledgerline.streaming.file_stream import read_landing_rows

    root = tmp_path / "landing"
    header = expected_header("deposits")
    # Made-up deposit lines: byte-order mark, CRLF ends, blank line, quoted comma, short and long rows.
    write(str(root / "deposits" / "a.csv"), ["\ufeff" + header + "\r", "1,2,fd,100.5,7.0,12\r", "", '3,4,"rd, x",1e3'])
    write(str(root / "deposits" / "b.txt"), [header, "5,6,fd,1,2,3,4,5,2024-01-02,,True,false,0,n,r,2024-01-02 03:04:05.5,extra"])
    files, lines = landing.read_landing_folder(spark, str(root))
    exact = landing.parse_folder(files, lines, "deposits").drop("line_number")
    batch = read_landing_rows(spark, str(root / "deposits"), ingest.DEPOSITS_FLOW)
    assert batch.exceptAll(exact).count() == 0 and exact.exceptAll(batch).count() == 0
    run = new_run_folder(spark, "splittable")
    table = "split_deposits_" + os.path.basename(run).replace("-", "_")
    stream = landing_rows_stream(spark, str(root / "deposits"), ingest.DEPOSITS_FLOW, splittable=True)
    append_to_table(stream, table, f"{run}/ckpt", path=f"{run}/table")
    streamed = spark.table(table).drop("ingestion_timestamp").withColumnRenamed("source_file", "file_path")
    streamed = streamed.select(*exact.columns)
    assert streamed.exceptAll(exact).count() == 0 and exact.exceptAll(streamed).count() == 0
