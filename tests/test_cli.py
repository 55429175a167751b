"""The command line lists every batch job and runs one into a Parquet folder."""

from __future__ import annotations

import os

from payscreen.__main__ import jobs, main


def test_lists_every_batch_job(capsys):
    assert main(["list"]) == 0
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()}
    assert listed == set(jobs())
    assert {"combined_alerts", "decode_transactions", "recent_alerts", "payment_burst_sessions"} <= listed


def test_runs_a_job_into_parquet(spark, data_root, tmp_path):
    out = str(tmp_path / "alerts")
    assert main(["run", "high_value_alerts", os.path.join(data_root, "sf0.001"), out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(
        os.path.join(data_root, "sf0.001", "payments.parquet")).where("amount > 1000 or isnan(amount)").count()
