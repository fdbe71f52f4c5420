"""Test running jobs and parsing their options through the CLI."""

from datetime import date

import pytest

from gridhaul.__main__ import main, build_parser
from gridhaul.sources.store import VersionedStore


def test_cli_runs_job(spark, small, output, tmp_path):
    main(
        [
            "add_product",
            small.folder,
            "--output",
            output,
            "--result",
            str(tmp_path / "receipts"),
        ]
    )
    added = (
        spark.read.parquet(str(tmp_path / "receipts"))
        .where("outcome = 'accepted'")
        .count()
    )
    assert (
        VersionedStore(spark, output).read("products").count()
        == len(small.tables["products"]) + added
        > added
        > 0
    )


def test_cli_converts_options_to_job_parameter_types():
    parse = build_parser().parse_args
    assert parse(["demand_forecast", "in", "--cutoff", "2026-04-06"]).cutoff == date(
        2026, 4, 6
    )
    assert parse(["replay_by_week", "in", "--weeks-at-once", "1"]).weeks_at_once == 1
    assert parse(
        ["delivery_cycle", "in", "--stages", "drive_van", "load_van"]
    ).stages == ["drive_van", "load_van"]
