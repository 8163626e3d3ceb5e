"""Tests for the command-line interface."""

import json

import pytest

from chartverse.cli import main
from chartverse.jobs import discover_jobs
from chartverse.operators.joins import DataValidationError


def test_passes_output_dir_and_as_of_date_to_job(spark, awkward_dir, tmp_path):
    main(
        [
            "chart_backfill",
            "--input",
            awkward_dir,
            "--output",
            str(tmp_path),
            "--as-of",
            "1960-01-01",
        ]
    )
    assert [path.name for path in tmp_path.glob("chart_weeks/*/chart_date=*")] == [
        "chart_date=1958-12-27"
    ]


def test_prints_rows_without_output_dir_and_raises_in_strict_mode(
    spark, awkward_dir, capsys
):
    main(["join_key_violations", "--input", awkward_dir])
    assert "a-b-c" in capsys.readouterr().out
    with pytest.raises(DataValidationError):
        main(["join_key_violations", "--input", awkward_dir, "--strict"])


def test_every_job_supports_help_flag(capsys):
    for arguments in [[], *([name] for name in discover_jobs())]:
        with pytest.raises(SystemExit, match="0"):
            main([*arguments, "--help"])
    assert "--as-of" in capsys.readouterr().out
