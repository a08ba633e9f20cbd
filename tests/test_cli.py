"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from regionmart import cli
from regionmart.jobs import all_jobs
from regionmart.vocabulary import RENTS
from tests.builders import make_landed_file
from tests.support import create_data_dir


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(all_jobs()) <= set(capsys.readouterr().out.split())


def test_passes_options_to_job_and_writes_result(spark, tmp_path):
    data_dir = create_data_dir(
        tmp_path / "data", workbook_files=[make_landed_file(7, RENTS, "2020-01-01")]
    )
    output_dir = str(tmp_path / "output")
    options = ["--data", data_dir, "--run-date", "2020-04-30", "--output", output_dir]
    assert cli.main(["latest_release", *options]) == 0
    assert spark.read.parquet(output_dir).where("file_id = 7").first().lag_months == 3


def test_failed_data_tests_change_exit_code_only_in_strict_mode(odd_dir, empty_dir):
    assert cli.main(["quality_suite", "--data", odd_dir]) == 0
    assert (
        cli.main(["quality_suite", "--data", odd_dir, "--strict"])
        == cli.EXIT_TESTS_FAILED
    )
    assert cli.main(["quality_suite", "--data", empty_dir, "--strict"]) == 0


@pytest.mark.parametrize("job", ["warehouse_build", "rental_trends"])
def test_missing_table_returns_missing_input_exit_code(spark, tmp_path, job):
    assert cli.main([job, "--data", str(tmp_path)]) == cli.EXIT_MISSING_INPUT
