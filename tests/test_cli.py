"""The command-line runner prints or writes any job's result."""

from ledgerline.__main__ import available_jobs, main
from ledgerline.session import new_run_folder


def test_cli_prints_and_writes(spark, data_root, capsys):
    assert {"loan_portfolio_summary", "medallion_refresh", "largest_borrowers"} <= set(available_jobs())
    tables = f"{data_root}/sf0.001"
    main(["default_rate", tables, "--rows", "3"])
    assert "default_rate_pct" in capsys.readouterr().out
    out = new_run_folder(spark, "cli") + "/out"
    main(["portfolio_share", tables, "--out", out])
    assert spark.read.parquet(out).count() > 0
