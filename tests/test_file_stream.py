"""The Structured Streaming load over a real landing folder."""

import datetime as dt
import os

from pyspark.sql import functions as F

from ledgerline.schemas import expected_header
from ledgerline.session import new_run_folder
from ledgerline.sources import landing
from ledgerline.streaming import ingest
from ledgerline.streaming.file_stream import run_file_flow


def write_file(folder, name, lines, minute):
    """Write a made-up landing file with a chosen modification time."""
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as fh:
        fh.write("".join(line + "\n" for line in lines))
    stamp = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc).timestamp() + 60 * minute
    os.utime(path, (stamp, stamp))
    return path


def customer_line(i):
    # Made-up customer record for the test.
    return f'{i},Name{i},Last,n{i}@x.example,555-0000,1980-01-02,"{i} Road, Block 1",City,MH,India,400001,savings,verified,2026-01-01 00:00:00.000001,2026-02-01 00:00:00'


def test_stream_drains_skips_recorded_and_reruns_as_noop(spark):
    run = new_run_folder(spark, "stream")
    folder = os.path.join(run, "landing", "customers", "2026")
    os.makedirs(folder)
    header = expected_header("customers")
    for i in range(5):
        write_file(folder, f"c{i}.csv", [header, customer_line(10 * i), customer_line(10 * i + 1)], 5 - i)
    write_file(folder, "skip.txt", [header, customer_line(99)], 0)
    local_root = os.path.join(run, "landing")
    recorded = spark.createDataFrame(
        [("customers_incr_flow", "lake://landing/customers/2026/c4.csv", dt.datetime(2026, 1, 1))], ingest.COMMIT_LOG_SCHEMA
    )
    log = ingest.CommitLog(spark, f"{run}/log").create(recorded)
    target, checkpoint = f"{run}/customers_bronze", f"{run}/checkpoints/customers_incr_flow"
    kwargs = dict(max_files=2, local_root=local_root, canonical_root="lake://landing")
    run_file_flow(spark, os.path.join(local_root, "customers"), ingest.CUSTOMERS_FLOW, target, checkpoint, log, **kwargs)
    table = log.rows(ingest.CUSTOMERS_FLOW)
    assert table.count() == 8
    sources = {r.source_file for r in table.select("source_file").distinct().collect()}
    assert sources == {f"lake://landing/customers/2026/c{i}.csv" for i in range(4)}
    assert table.filter(F.col("address") == "10 Road, Block 1").count() == 1
    assert table.filter(F.col("ingestion_timestamp").isNull()).count() == 0

    run_file_flow(spark, os.path.join(local_root, "customers"), ingest.CUSTOMERS_FLOW, target, checkpoint, log, **kwargs)
    assert log.rows(ingest.CUSTOMERS_FLOW).count() == 8

    write_file(folder, "late.csv", [header, customer_line(500)], 60)
    run_file_flow(spark, os.path.join(local_root, "customers"), ingest.CUSTOMERS_FLOW, target, checkpoint, log, **kwargs)
    table = log.rows(ingest.CUSTOMERS_FLOW)
    assert table.count() == 9
    assert log.read().filter("flow = 'customers_incr_flow'").count() == 6


def test_stream_rows_equal_parsed_lines(spark, tmp_path):
    root = tmp_path / "landing"
    folder = root / "loans"
    folder.mkdir(parents=True)
    header = expected_header("loans")
    # Made-up loan lines: short, extra field, unparsable number, dd/MM/yyyy date, CRLF.
    lines = [
        header,
        "1,7,home,100000.0,12.0,12,8884.88,2024-01-05,2025-01-05,active,700,none,1000.0,180.0,106618.56,2024-01-05 10:00:00.123456\r",
        "2,7,auto,N/A,9.5,24",
        "3,8,\" personal\",12.5,9.5,24,1.0,05/01/2024,,closed,650,gold,1.0,1.0,1.0,2024-01-05 10:00:00,extra",
        "",
    ]
    write_file(str(folder), "a.txt", lines, 1)
    run = new_run_folder(spark, "stream-parse")
    log = ingest.CommitLog(spark, f"{run}/log").create()
    target = f"{run}/loans_bronze"
    run_file_flow(spark, str(folder), ingest.LOANS_FLOW, target, f"{run}/ckpt", log)
    streamed = log.rows(ingest.LOANS_FLOW).drop("source_file", "ingestion_timestamp")
    files, read_lines = landing.read_landing_folder(spark, str(root))
    parsed = landing.parse_folder(files, read_lines, "loans").drop("file_path", "line_number")
    assert streamed.count() == 3
    assert streamed.exceptAll(parsed).count() == 0 and parsed.exceptAll(streamed).count() == 0


def test_stream_admits_at_most_max_files_per_batch(spark):
    run = new_run_folder(spark, "stream-batches")
    folder = os.path.join(run, "landing", "loans")
    os.makedirs(folder)
    header = expected_header("loans")
    for i in range(120):
        write_file(folder, f"l{i:03d}.csv", [header, f"{i},1,home,1000.0"], i)
    log = ingest.CommitLog(spark, f"{run}/log").create()
    target = f"{run}/loans_bronze"
    run_file_flow(spark, folder, ingest.LOANS_FLOW, target, f"{run}/ckpt", log)
    table = log.rows(ingest.LOANS_FLOW)
    assert table.count() == 120
    per_batch = sorted(r["count"] for r in table.groupBy("ingestion_timestamp").count().collect())
    assert per_batch == [20, 50, 50]


def test_generated_sample_files_run_through_the_refresh(spark):
    import uuid

    from ledgerline.plans.refresh import RefreshTargets, refresh_from_landing_folder
    from ledgerline.sources import synthetic

    run = new_run_folder(spark, "sample-refresh")
    now = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
    synthetic.generate_sample_files(spark, f"{run}/landing", 42, now, 300, 500, 700)
    paths = {f.name: f"{run}/{f.target}" for f in ingest.FLOWS}
    targets = RefreshTargets(paths, f"{run}/log", f"{run}/reports", "sample_" + uuid.uuid4().hex[:8])
    ingest.CommitLog(spark, targets.commit_log).create()
    counts = refresh_from_landing_folder(spark, f"{run}/landing", targets, "2026-06-01", f"{run}/checkpoints")
    assert (counts["customers_bronze"], counts["loans_bronze"], counts["deposits_bronze"]) == (300, 500, 700)
    generated = synthetic.generate_loans(spark, 500, 42, now, 300)
    loaded = targets.bronze(spark, ingest.LOANS_FLOW).drop("source_file", "ingestion_timestamp")
    assert loaded.exceptAll(generated).count() == 0 and generated.exceptAll(loaded).count() == 0
    share = spark.table(f"{targets.database}.loan_portfolio_summary").agg(F.sum("portfolio_share_pct")).first()[0]
    assert abs(share - 100.0) < 1e-9
    assert counts["customer_360"] == 300
    again = refresh_from_landing_folder(spark, f"{run}/landing", targets, "2026-06-01", f"{run}/checkpoints")
    assert again["loans_bronze"] == 500


def test_continuous_trigger_picks_up_files_as_they_land(spark):
    run = new_run_folder(spark, "stream-continuous")
    folder = os.path.join(run, "landing", "loans")
    os.makedirs(folder)
    header = expected_header("loans")
    write_file(folder, "a.csv", [header, "1,1,home,1000.0"], 0)
    log = ingest.CommitLog(spark, f"{run}/log").create()
    target = f"{run}/loans_bronze"
    query = run_file_flow(spark, folder, ingest.LOANS_FLOW, target, f"{run}/ckpt", log, processing_time="1 second")
    try:
        query.processAllAvailable()
        write_file(folder, "b.csv", [header, "2,1,auto,2000.0", "3,1,auto,3000.0"], 5)
        query.processAllAvailable()
    finally:
        query.stop()
    assert log.rows(ingest.LOANS_FLOW).count() == 3


def test_edited_seen_file_is_not_loaded_again(spark):
    run = new_run_folder(spark, "stream-edit")
    folder = os.path.join(run, "landing", "deposits")
    os.makedirs(folder)
    header = expected_header("deposits")
    write_file(folder, "d.csv", [header, "1,1,fd,1000.0"], 0)
    log = ingest.CommitLog(spark, f"{run}/log").create()
    target, checkpoint = f"{run}/deposits_bronze", f"{run}/ckpt"
    run_file_flow(spark, folder, ingest.DEPOSITS_FLOW, target, checkpoint, log)
    write_file(folder, "d.csv", [header, "1,1,fd,1000.0", "2,1,rd,5.0"], 30)
    run_file_flow(spark, folder, ingest.DEPOSITS_FLOW, target, checkpoint, log)
    assert log.rows(ingest.DEPOSITS_FLOW).count() == 1
    fresh_checkpoint = f"{run}/ckpt-new"
    run_file_flow(spark, folder, ingest.DEPOSITS_FLOW, target, fresh_checkpoint, log)
    assert log.rows(ingest.DEPOSITS_FLOW).count() == 1
