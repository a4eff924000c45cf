"""Incremental loads: batching, restart, rerun and replay safety."""

import datetime as dt
import uuid

import pytest
from compare import multiset_diff
from pyspark.sql import functions as F

from ledgerline.plans import jobs
from ledgerline.session import new_run_folder
from ledgerline.streaming import ingest
from ledgerline.schemas import expected_header


def make_landing(spark, n_files, lines_per_file=2, folder="loans"):
    """Made-up landing files for the test: ``n_files`` loan files with a header and data lines."""
    base = dt.datetime(2026, 6, 1)
    files, lines = [], []
    for i in range(n_files):
        path = f"lake://landing/{folder}/f{i:04d}.csv"
        # Arrival order differs from name order for every third file.
        minutes = n_files - i if i % 3 == 0 else i
        files.append((path, folder, f"f{i:04d}.csv", base + dt.timedelta(minutes=minutes), 100))
        lines.append((path, 1, expected_header(folder)))
        for j in range(lines_per_file):
            lines.append((path, j + 2, f"{i * 100 + j},{i},home,1000.0"))
    files_df = spark.createDataFrame(files, "file_path string, folder string, file_name string, modified_at timestamp, size_bytes long")
    lines_df = spark.createDataFrame(lines, "file_path string, line_number int, line string")
    return files_df, lines_df


def new_log(spark, run, initial=None):
    return ingest.CommitLog(spark, f"{run}/log").create(initial)


def test_batches_are_oldest_first_and_capped(spark):
    files, _ = make_landing(spark, 120)
    committed = spark.createDataFrame([], ingest.COMMIT_LOG_SCHEMA)
    waiting = ingest.waiting_files(files, committed, ingest.LOANS_FLOW)
    plan = ingest.plan_batches(waiting, new_run_folder(spark, "plan")).collect()
    sizes = {}
    for r in plan:
        sizes[r.batch_index] = sizes.get(r.batch_index, 0) + 1
    assert sizes == {0: 50, 1: 50, 2: 20}
    by_time = sorted(plan, key=lambda r: r.modified_at)
    assert [r.batch_index for r in by_time] == sorted(r.batch_index for r in plan)


def test_restart_neither_repeats_nor_loses(spark):
    files, lines = make_landing(spark, 120)
    run = new_run_folder(spark, "restart")
    log = new_log(spark, run)
    target = f"{run}/loans_bronze"
    first = ingest.run_load(spark, files, lines, log, ingest.LOANS_FLOW, target, max_batches=1)
    assert (first.batches, first.files) == (1, 50)
    rest = ingest.run_load(spark, files, lines, log, ingest.LOANS_FLOW, target)
    assert (rest.batches, rest.files) == (2, 70)
    again = ingest.run_load(spark, files, lines, log, ingest.LOANS_FLOW, target)
    assert again.files == 0
    table = log.rows(ingest.LOANS_FLOW)
    assert table.count() == 240
    assert table.select("source_file").distinct().count() == 120
    stamps = table.groupBy("source_file").agg(F.countDistinct("ingestion_timestamp").alias("n"))
    assert stamps.filter("n > 1").count() == 0
    assert log.read().count() == 120


def test_half_written_batches_count_once(spark):
    files, lines = make_landing(spark, 3)
    run = new_run_folder(spark, "replay")
    log = new_log(spark, run)
    target = f"{run}/loans_bronze"
    # As after a stop while the rows were written: some are there, and no file is recorded.
    pending = ingest.pending_rows(files, lines, log.read(), ingest.LOANS_FLOW)
    pending.limit(2).write.parquet(f"{target}/load-stopped/rows/batch_index=0")
    assert log.rows(ingest.LOANS_FLOW).count() == 0
    ingest.run_load(spark, files, lines, log, ingest.LOANS_FLOW, target)
    assert sorted(r.loan_id for r in log.rows(ingest.LOANS_FLOW).collect()) == [0, 1, 100, 101, 200, 201]
    assert log.read().count() == 3


def test_small_batches_are_single_files_and_empty_ones_are_recorded(spark):
    files, lines = make_landing(spark, 8)
    lines = lines.filter("line_number = 1 OR file_path NOT LIKE '%f0000.csv'").repartition(20)
    run = new_run_folder(spark, "small-batches")
    log = new_log(spark, run)
    report = ingest.run_load(spark, files, lines, log, ingest.LOANS_FLOW, f"{run}/loans_bronze", max_files=1)
    assert (report.batches, report.files) == (8, 8)
    table = log.rows(ingest.LOANS_FLOW)
    assert table.count() == 14 and len(table.inputFiles()) == 7
    assert log.read().count() == 8


def test_batches_written_together_keep_their_order_and_their_folders(spark, monkeypatch):
    files, lines = make_landing(spark, 40)
    order = {r.file_path: n for n, r in enumerate(files.orderBy("modified_at", "file_path").collect())}
    recorded = []
    record = ingest.CommitLog.record_files
    monkeypatch.setattr(ingest.CommitLog, "record_files", lambda *args: recorded.append(record(*args)))
    for steps, step_bytes in ((1, ingest.STEP_BYTES), (4, 5 * ingest.LEAST_BATCH_BYTES)):
        monkeypatch.setattr(ingest, "STEP_BYTES", step_bytes)
        recorded.clear()
        run = new_run_folder(spark, "steps")
        log = new_log(spark, run)
        report = ingest.run_load(spark, files, lines, log, ingest.LOANS_FLOW, f"{run}/loans_bronze", max_files=2)
        assert (report.batches, report.files, len(recorded)) == (20, 40, steps)
        table = log.rows(ingest.LOANS_FLOW)
        assert table.columns == ingest.LOANS_FLOW.schema.names and len(table.inputFiles()) == 20
        loaded = table.groupBy("source_file", "ingestion_timestamp").count().collect()
        assert len(loaded) == 40 and {r["count"] for r in loaded} == {2}
        times = sorted({r.ingestion_timestamp for r in loaded})
        assert {r.source_file: times.index(r.ingestion_timestamp) for r in loaded} == {path: n // 2 for path, n in order.items()}
        committed = {r.file_path: r.committed_at for r in log.read().collect()}
        assert committed == {r.source_file: r.ingestion_timestamp for r in loaded}


def test_refresh_changes_records_all_small_batches_at_once(spark, monkeypatch, tmp_path):
    files, lines = make_landing(spark, 120)
    committed = spark.createDataFrame([("deposit_incr_flow", "lake://landing/deposits/old.csv", dt.datetime(2026, 1, 1))], ingest.COMMIT_LOG_SCHEMA)
    tables = {"landing_files": files, "landing_lines": lines, "ingested_files": committed,
              "loans": spark.createDataFrame([], ingest.LOANS_FLOW.schema), "deposits": spark.createDataFrame([], ingest.DEPOSITS_FLOW.schema)}
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    recorded = []
    record = ingest.CommitLog.record_files
    monkeypatch.setattr(ingest.CommitLog, "record_files", lambda *args: recorded.append(record(*args)))
    changed = jobs.refresh_changes(spark, str(tmp_path)).filter("report = 'loan_portfolio_summary'").collect()
    assert sum(r.count_after for r in changed) == 240 and {r.count_before for r in changed} == {None}
    assert len(recorded) == 1


def test_a_step_holds_a_bounded_amount_of_text():
    gigabyte = ingest.STEP_BYTES
    assert ingest.step_starts([]) == []
    assert ingest.step_starts([gigabyte // 2] * 5) == [0, 2, 4]
    assert ingest.step_starts([5 * gigabyte, None, 0, gigabyte]) == [0, 1]
    assert ingest.step_starts([0] * 2500) == [0, 1024, 2048]


def test_recorded_files_are_skipped(spark):
    files, lines = make_landing(spark, 4)
    run = new_run_folder(spark, "recorded")
    done = spark.createDataFrame(
        [("loans_incr_flow", "lake://landing/loans/f0001.csv", dt.datetime(2026, 1, 1)),
         ("deposit_incr_flow", "lake://landing/loans/f0002.csv", dt.datetime(2026, 1, 1))],
        ingest.COMMIT_LOG_SCHEMA,
    )
    log = new_log(spark, run, done)
    target = f"{run}/loans_bronze"
    ingest.run_load(spark, files, lines, log, ingest.LOANS_FLOW, target)
    loaded = {r.source_file for r in log.rows(ingest.LOANS_FLOW).select("source_file").distinct().collect()}
    assert loaded == {"lake://landing/loans/f0000.csv", "lake://landing/loans/f0002.csv", "lake://landing/loans/f0003.csv"}


def test_customer_flow_takes_only_csv_names(spark):
    files = spark.createDataFrame(
        [("a/x.csv", "customers", "x.csv", dt.datetime(2026, 1, 1), 1),
         ("a/y.CSV", "customers", "y.CSV", dt.datetime(2026, 1, 1), 1),
         ("a/z.txt", "customers", "z.txt", dt.datetime(2026, 1, 1), 1),
         ("b/z.txt", "loans", "z.txt", dt.datetime(2026, 1, 1), 1)],
        "file_path string, folder string, file_name string, modified_at timestamp, size_bytes long",
    )
    committed = spark.createDataFrame([], ingest.COMMIT_LOG_SCHEMA)
    got = {(r.flow, r.file_path) for r in ingest.all_waiting_files(files, committed).collect()}
    assert got == {("customers_incr_flow", "a/x.csv"), ("loans_incr_flow", "b/z.txt")}


def test_ingest_jobs_agree_with_parsed_lines(spark, data_root):
    tables = f"{data_root}/sf0.01"
    for flow, job in [(ingest.CUSTOMERS_FLOW, jobs.ingest_customers), (ingest.LOANS_FLOW, jobs.ingest_loans),
                      (ingest.DEPOSITS_FLOW, jobs.ingest_deposits)]:
        loaded = job(spark, tables)
        files, lines = jobs._landing(spark, tables)
        committed = spark.read.parquet(f"{tables}/ingested_files.parquet")
        expected = ingest.pending_rows(files, lines, committed, flow).drop("ingestion_timestamp")
        got = loaded.drop("ingestion_timestamp")
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
        modified = files.select(F.col("file_path").alias("source_file"), "modified_at")
        early = loaded.join(modified, "source_file").filter(F.col("ingestion_timestamp") < F.col("modified_at"))
        assert early.count() == 0


def test_incremental_append_second_run_is_noop(spark, data_root):
    tables = f"{data_root}/sf0.01"
    counts = {r.source_file: r.row_count for r in jobs.incremental_append(spark, tables).collect()}
    raw = spark.read.parquet(f"{tables}/loans.parquet")
    for r in raw.groupBy("source_file").count().collect():
        assert counts[r.source_file] == r["count"]
    new_rows = jobs.ingest_loans(spark, tables).count()
    assert sum(counts.values()) == raw.count() + new_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_medallion_refresh_counts(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    counts = {r.dataset: r.row_count for r in jobs.medallion_refresh(spark, tables).collect()}
    raw = {"customers_bronze": "bank_customers", "loans_bronze": "loans", "deposits_bronze": "deposits"}
    loaders = {"customers_bronze": jobs.ingest_customers, "loans_bronze": jobs.ingest_loans, "deposits_bronze": jobs.ingest_deposits}
    for name, table in raw.items():
        expected = spark.read.parquet(f"{tables}/{table}.parquet").count() + loaders[name](spark, tables).count()
        assert counts[name] == expected
    assert set(counts) == set(raw) | {"loan_portfolio_summary", "loan_monthly_trends", "deposit_portfolio_summary", "customer_360"}


def test_refresh_rerun_changes_nothing(spark, data_root):
    from ledgerline.plans.refresh import RefreshTargets, medallion_refresh

    tables = f"{data_root}/sf0.001"
    files, lines = jobs._landing(spark, tables)
    run = new_run_folder(spark, "rerun")
    paths = {f.name: f"{run}/{f.target}" for f in ingest.FLOWS}
    seeds = {"customers_incr_flow": "bank_customers", "loans_incr_flow": "loans", "deposit_incr_flow": "deposits"}
    snapshots = {name: [f"{tables}/{table}.parquet"] for name, table in seeds.items()}
    targets = RefreshTargets(paths, f"{run}/log", f"{run}/reports", "rerun_" + uuid.uuid4().hex[:8], base_paths=snapshots)
    ingest.CommitLog(spark, targets.commit_log).create(spark.read.parquet(f"{tables}/ingested_files.parquet"))
    first = medallion_refresh(spark, files, lines, targets, "2026-06-01")
    report_before = spark.table(f"{targets.database}.loan_portfolio_summary").collect()
    tables_before = {r.tableName for r in spark.sql(f"SHOW TABLES IN {targets.database}").collect()}
    second = medallion_refresh(spark, files, lines, targets, "2026-06-01")
    assert first == second
    assert {r.tableName for r in spark.sql(f"SHOW TABLES IN {targets.database}").collect()} == tables_before
    report_after = spark.table(f"{targets.database}.loan_portfolio_summary").collect()
    assert multiset_diff([tuple(r) for r in report_before], [tuple(r) for r in report_after]) == []


def test_loan_upsert_picks_a_top_ranked_version(spark, data_root):
    from ledgerline.sources import landing

    tables = f"{data_root}/odd"
    got = {r.loan_id: r for r in jobs.loan_upsert_from_landing(spark, tables).collect()}
    files, lines = jobs._landing(spark, tables)
    committed = spark.read.parquet(f"{tables}/ingested_files.parquet")
    waiting = ingest.waiting_files(files, committed, ingest.LOANS_FLOW).select("file_path", "modified_at")
    landed = landing.parse_lines(lines.join(waiting.select("file_path"), "file_path", "left_semi"), ingest.LOANS_FLOW.fields)
    candidates = {}

    def offer(loan_id, rank, row):
        if loan_id is None:
            return
        best = candidates.get(loan_id)
        if best is None or rank > best[0]:
            candidates[loan_id] = (rank, [row])
        elif rank == best[0]:
            best[1].append(row)

    never = dt.datetime.min
    for r in spark.read.parquet(f"{tables}/loans.parquet").collect():
        offer(r.loan_id, (0, r.ingestion_timestamp, r.created_at or never), (r.loan_status, r.loan_amount, r.source_file))
    modified = {r.file_path: r.modified_at for r in waiting.collect()}
    for r in landed.collect():
        offer(r.loan_id, (1, modified[r.file_path], r.line_number), (r.loan_status, r.loan_amount, r.file_path))
    assert set(got) == set(candidates)
    for loan_id, row in got.items():
        assert (row.loan_status, row.loan_amount, row.source_file) in candidates[loan_id][1], loan_id


def test_ingest_lineage_stamps_every_deposit_line(spark, data_root):
    tables = f"{data_root}/odd"
    out = jobs.ingest_lineage(spark, tables)
    files, lines = jobs._landing(spark, tables)
    deposit_files = {r.file_path: r.modified_at for r in files.filter("folder = 'deposits'").collect()}
    expected = {
        (r.file_path, r.line_number)
        for r in lines.collect()
        if r.file_path in deposit_files and r.line_number > 1 and (r.line[:-1] if r.line.endswith("\r") else r.line) != ""
    }
    rows = out.collect()
    assert {(r.source_file, r.line_number) for r in rows} == expected
    assert len({r.ingestion_timestamp for r in rows}) == 1
    assert all(r.ingestion_timestamp.replace(tzinfo=None) >= deposit_files[r.source_file].replace(tzinfo=None) for r in rows)
