from __future__ import annotations

import pytest

from signalcast import cli
from signalcast.storage.table import StoredTable
from tests.building import utc_ts


def test_runs_batch_job(spark, odd_dir, tmp_path, capsys):
    period_args = ["--start", "2019-01-01", "--end", "2019-01-01 23:00"]
    cli.main(
        [
            "label-prices",
            "--bars",
            f"{odd_dir}/price_bars.parquet",
            *period_args,
            "--output",
            str(tmp_path),
        ]
    )
    assert (
        spark.read.parquet(f"{tmp_path}/labels").select("hour_ts").distinct().count()
        == 24
    )
    assert "return_scaled" in capsys.readouterr().out


def test_runs_streaming_job(spark, odd_dir, tmp_path):
    source_args = ["--trade-orders", f"{odd_dir}/trade_orders.parquet"]
    cli.main(
        [
            "stream-volume",
            *source_args,
            "--store",
            str(tmp_path),
            "--layout.buy",
            "Balance",
            "--layout.sell",
            "none",
        ]
    )
    assert StoredTable(spark, f"{tmp_path}/volume").read().count() == 1


def test_runs_predefined_query(spark, odd_dir, tmp_path):
    cli.main(
        [
            "query",
            "--name",
            "input_quality_report",
            "--data-dir",
            odd_dir,
            "--output",
            str(tmp_path),
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/input_quality_report").count() == 13


def test_reports_missing_required_option(capsys):
    with pytest.raises(SystemExit):
        cli.main(["trade-volume", "--orders", "somewhere"])
    assert "--output" in capsys.readouterr().err
