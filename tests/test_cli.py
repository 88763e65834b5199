"""Tests for the command-line interface."""

import pytest

from rollbook import latest_release
from rollbook.catalog import JOBS
from rollbook.cli import build_parser, main


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in JOBS)


def test_options_are_passed_to_job(spark, small, output, capsys):
    main(["publish_reports", small, "--output-dir", output, "--term-id", "1"])
    assert latest_release(spark, output).notes == {"term_id": 1}
    assert "capacity_status" in capsys.readouterr().out


def test_saves_result_as_csv(spark, small, output):
    save_args = ["--save", output, "--format", "csv"]
    main(["approx_grade_quantiles", small, "--percents", "1", "99", *save_args])
    assert {row.pct for row in spark.read.csv(output, header=True).collect()} == {
        "1",
        "99",
    }


def test_rejects_option_not_supported_by_job(small):
    with pytest.raises(SystemExit):
        main(["offering_catalog", small, "--term-id", "1"])
