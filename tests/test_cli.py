"""Tests for the command-line interface."""

import pyarrow.parquet as pq
import pytest

from tallyhouse.cli import build_parser, main
from tallyhouse.jobs import JOBS
from tallyhouse.sql_statements import load_statements
from tallyhouse.streaming.sinks import TriggerConfig
from tests.support.tables import assert_same_rows, run_sql


def test_help_lists_every_job():
    help_tokens = build_parser().format_help().split()

    assert set(JOBS) <= set(help_tokens)


def test_options_match_job_parameters():
    parser = build_parser()

    args = parser.parse_args(
        ["stream_payment_mix", "in", "--pace", '{"files_per_batch": 2}']
    )

    assert (args.data_dir, args.pace) == ("in", TriggerConfig(files_per_batch=2))
    assert "output_dir" not in args
    with pytest.raises(SystemExit):
        parser.parse_args(["peak_season", "in", "--feeds", "users"])


@pytest.mark.usefixtures("spark")
def test_prints_or_saves_result(sample_dir, tmp_path, capsys):
    main(
        [
            "slice_sales",
            sample_dir,
            "--by",
            "season",
            "--filters",
            '{"season": ["Fall"]}',
        ]
    )
    main(["peak_month", sample_dir, "--save", str(tmp_path / "answer")])

    stdout = capsys.readouterr().out
    assert "Fall" in stdout and "Winter" not in stdout
    saved_rows = pq.read_table(tmp_path / "answer").to_pylist()
    assert_same_rows(saved_rows, run_sql(sample_dir, load_statements()["peak_month"]))


@pytest.mark.usefixtures("spark")
def test_fail_if_exits_when_condition_matches(sample_dir):
    main(["peak_season", sample_dir, "--fail-if", "TotalOrders = 0"])

    with pytest.raises(SystemExit, match="TotalOrders > 0"):
        main(["peak_season", sample_dir, "--fail-if", "TotalOrders > 0"])
