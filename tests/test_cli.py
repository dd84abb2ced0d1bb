"""Test that the CLI exposes every job and forwards its options."""

import pyarrow.parquet as pq
import pytest

from motorpool.catalog import discover_jobs
from motorpool.cli import main
from motorpool.functions.dates import Period
from motorpool.plans.revenue import top_n_location
from tests.support import assert_same_rows


def test_options_are_passed_to_job(spark, data_dir, tmp_path):
    export_dir = str(data_dir / "sf0.001")
    period = "2023-08-01..2023-08-31"
    output_dir = tmp_path / "top"
    main(
        [
            "top_n_location",
            export_dir,
            "--n",
            "3",
            "--period",
            period,
            "--output",
            str(output_dir),
        ]
    )
    assert_same_rows(
        pq.read_table(output_dir),
        top_n_location(spark, export_dir, 3, Period.parse(period)),
    )


def test_results_are_printed_by_default(spark, data_dir, capsys):
    main(
        [
            "compute_revenue",
            str(data_dir / "sf0.001"),
            "--periods",
            "2020-01-01",
            "2020-02-02",
        ]
    )
    stdout = capsys.readouterr().out
    assert "2020-01-01" in stdout and "2020-02-02" in stdout


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())


def test_invalid_option_is_rejected_before_job_runs(capsys):
    with pytest.raises(SystemExit):
        main(["top_n_location", "nowhere", "--period", "yesterday"])
    assert "--period" in capsys.readouterr().err
