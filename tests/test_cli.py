"""Tests that the CLI exposes every job and its options."""

from dataclasses import replace

import pytest

from leadoff import cli
from leadoff.models.trees import Forest
from leadoff.plans.defaults import LONG_BOOSTING
from leadoff.plans.schedule import schedule_matchups
from leadoff.sources.feeds import Feeds
from tests.support import assert_same_rows, parse_date


def test_parses_table_feature_and_model_options():
    command = (
        "compare_models /data --table training_halves /my.csv --rename training_halves Y label"
        " --features walks K/9 --forest-depth 30 --forest-min-leaf-rows 1 --boosting-rate 0.1"
    )
    options = vars(cli.build_parser().parse_args(command.split()))
    arguments = cli.build_job_arguments(options["job"], options)
    table = "training_halves"
    assert arguments["data_dir"] == Feeds(
        "/data", {table: "/my.csv"}, {table: {"Y": "label"}}
    )
    assert arguments["features"] == ["walks", "K/9"]
    assert arguments["forest"] == Forest(depth=30, min_leaf_rows=1)
    assert arguments["boosting"] == replace(LONG_BOOSTING, rate=0.1)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.discover_jobs()) <= set(capsys.readouterr().out.split())


def test_save_option_writes_result_to_parquet(spark, tiny, tmp_path):
    output_path = str(tmp_path / "slate")
    cli.main(["schedule_matchups", tiny, "--day", "2025-06-01", "--save", output_path])
    assert_same_rows(
        spark.read.parquet(output_path),
        schedule_matchups(spark, tiny, parse_date("2025-06-01")),
    )
