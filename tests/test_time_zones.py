"""Results do not depend on the session time zone."""

import datetime as dt

from ledgerline.plans import jobs
from ledgerline.session import new_run_folder
from ledgerline.sources import landing, synthetic


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_zone_independent_results(spark, data_root):
    tables = f"{data_root}/odd"
    names = ("typed_csv_scan", "late_loan_months", "loan_monthly_trends", "deposits_silver", "malformed_landing_lines")
    utc = {name: rows(getattr(jobs, name)(spark, tables)) for name in names}
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        for name in names:
            assert rows(getattr(jobs, name)(spark, tables)) == utc[name], name
        now = dt.datetime(2026, 6, 1, 20, 30, tzinfo=dt.timezone.utc)
        root = new_run_folder(spark, "zone-files")
        synthetic.generate_sample_files(spark, root, 42, now, 50, 60, 70)
        files, lines = landing.read_landing_folder(spark, root)
        loaded = landing.parse_folder(files, lines, "loans").drop("file_path", "line_number")
        generated = synthetic.generate_loans(spark, 60, 42, now, 50)
        assert loaded.exceptAll(generated).count() == 0 and generated.exceptAll(loaded).count() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
