"""End-to-end tests for the ELT pipeline, its restart behaviour and its CLI."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from filmstrata import cli
from filmstrata.model import DIM_MOVIE
from filmstrata.plans.clean import clean
from filmstrata.plans.prepare import SOURCE_SCHEMAS
from filmstrata.plans.source_rows import extract_source
from filmstrata.session import create_metadata_df
from filmstrata.sources.lake import Lake
from tests.support import make_run_fetches, make_fetch_table, collect_sorted

EXPECTED_RATING = (1, 1, Decimal("4.5"), datetime(1970, 1, 2))


def inject_failure(monkeypatch, target_class, method_name, should_fail):
    original = getattr(target_class, method_name)

    def wrapper(self, *args):
        if should_fail(*args):
            raise InterruptedError
        return original(self, *args)

    monkeypatch.setattr(target_class, method_name, wrapper)


def test_cli_runs_steps_individually(spark, tmp_path, capsys):
    def run_cli(*args):
        exit_code = cli.main([*map(str, args), "--lake", str(tmp_path / "lake")], spark)
        return exit_code, [
            json.loads(line) for line in capsys.readouterr().out.splitlines()
        ]

    conflicting_fetches = make_run_fetches(
        "run-2", day=2, genres=[{"id": 2, "name": "Noir"}]
    )
    make_fetch_table(spark, make_run_fetches()).write.parquet(str(tmp_path / "first"))
    make_fetch_table(spark, conflicting_fetches).write.parquet(str(tmp_path / "second"))
    warehouse_args = "--warehouse", tmp_path / "warehouse"

    assert run_cli("extract", "--pages", tmp_path / "first")[0] == 0
    assert [line["rows_written"] for line in run_cli("clean")[1]] == [1, 1, 1, 1]
    assert run_cli("clean") == (0, [])
    assert [line["rows_inserted"] for line in run_cli("load", *warehouse_args)[1]] == [
        1,
        1,
        1,
        1,
    ]
    assert {"rating_mart", "movie_scorecard"} < {
        line["table"] for line in run_cli("publish", *warehouse_args)[1]
    }

    exit_code, lines = run_cli("run", "--pages", tmp_path / "second", *warehouse_args)
    assert exit_code == 1
    outcomes = [(line["outcome"], line["refusal"]) for line in lines[3:5]]
    assert outcomes == [
        ("refused", "unique(name) x1, first at key 1"),
        ("skipped", None),
    ]

    assert [line["schema_version"] for line in run_cli("replay")[1]] == [2] * 6
    assert (
        cli.main(
            ["page", "dim_genre", "--warehouse", str(tmp_path / "warehouse")], spark
        )
        == 0
    )
    assert json.loads(capsys.readouterr().out) == {"id": 1, "name": "Noir"}


def test_deduplication_keeps_first_source_line_per_id(spark, tmp_path):
    tables = {
        name: create_metadata_df(spark, [], schema)
        for name, schema in SOURCE_SCHEMAS.items()
    }
    rows = [
        (1, f"Line {line_number}", "en", [], None, None, None, line_number)
        for line_number in range(50, 0, -1)
    ]
    tables["movies"] = create_metadata_df(spark, rows, SOURCE_SCHEMAS["movies"])
    lake = Lake(spark, str(tmp_path))
    assert [result.records_valid for result in extract_source(lake, **tables)] == [
        0,
        50,
        0,
    ]
    snapshot_date = clean(lake.bronze, lake.silver)[0].snapshot_date
    assert collect_sorted(
        lake.silver.read(DIM_MOVIE, [snapshot_date]).select("title")
    ) == [("Line 1",)]


def test_cli_runs_query_by_name(spark, small_dir, tmp_path):
    path_args = "--tables", small_dir, "--output", str(tmp_path / "result")
    assert cli.main(["query", "plans.gold.gold_user_retention", *path_args], spark) == 0
    assert "retention" in spark.read.parquet(str(tmp_path / "result")).columns
    with pytest.raises(SystemExit):
        cli.main(["query", "plans.gold.no_such_report", *path_args], spark)
