"""The command line runs a report and the daily job into the given folders."""

from __future__ import annotations

import os

import pytest

from playmetrics.__main__ import main
from playmetrics.operators.files import InputCheckFailed
from tests.test_golden import FILES, write_golden


def test_report_and_daily_job(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    assert main(["report", "top_genres", "--root", root, "--to", str(tmp_path / "top")]) == 0
    assert spark.read.parquet(str(tmp_path / "top")).count() > 0
    assert main(["daily-job", "--root", root, "--out", str(tmp_path / "run"),
                 "--run-date", "2024-07-01"]) == 0
    kpi = spark.read.parquet(str(tmp_path / "run" / "kpi" / "top_genres"))
    assert kpi.count() == spark.read.parquet(str(tmp_path / "top")).count()


def test_gated_run_archives_processed_files(spark, tmp_path):
    root = write_golden(spark, str(tmp_path / "tables"))
    landing = tmp_path / "land"
    for path in FILES:  # empty stand-ins for the landed stream files
        (landing / path).parent.mkdir(parents=True, exist_ok=True)
        (landing / path).write_text("")
    assert main(["daily-job", "--gate", "--root", root, "--out", str(tmp_path / "run"),
                 "--landing-root", str(landing), "--archive-root", str(tmp_path / "arch")]) == 0
    for path in FILES:
        assert not (landing / path).exists()
        assert (tmp_path / "arch" / path.replace("landing/", "archived_data/", 1)).exists()


def test_deliver_and_audit(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "odd")
    (tmp_path / "in").mkdir()
    # A made-up play.
    (tmp_path / "in" / "streams1.csv").write_text(
        "user_id,track_id,listen_time\n1,t1,2024-06-25 08:00:00\n")
    assert main(["deliver", "--root", root, "--landing", str(tmp_path / "in"),
                 "--archive", str(tmp_path / "arch"), "--store", str(tmp_path / "store")]) == 0
    assert spark.read.parquet(str(tmp_path / "store" / "plays")).count() > 0
    assert list((tmp_path / "arch").glob("streams1.*.csv"))
    with pytest.raises(InputCheckFailed):
        main(["audit", "--root", root, "--to", str(tmp_path / "audit")])
    assert spark.read.parquet(str(tmp_path / "audit" / "files")).count() > 0
    assert spark.read.parquet(str(tmp_path / "audit" / "headers")).count() > 0
