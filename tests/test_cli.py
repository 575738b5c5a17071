"""End-to-end CLI tests, from landed files to reports."""

import inspect
import json

import pytest

from playtally import cli
from playtally.commands import ANALYSES, COMMANDS, MissingOption
from playtally.jobs.summaries import EngagementSummary, open_visitor_table
from playtally.sqltext import duckdb_sql
from tests.builders import api_event, day, write_text
from tests.comparing import assert_same_rows, connect


@pytest.fixture
def run(spark, lake):
    def run_command(*args):
        lake_args = ["--lake", lake.root, "--database", lake.catalog.database]
        cli.run(spark, cli.build_parser().parse_args([*map(str, args), *lake_args]))

    return run_command


def test_pipeline_from_landed_files_to_reports(spark, run, tmp_path, capsys):
    pages = tmp_path / "pages"
    documents = tmp_path / "documents"
    tracked = tmp_path / "tracked.json"
    historical_events = [api_event(), api_event("v2", progress=0)]
    next_day_events = [
        api_event(visitor, time="2024-03-05T08:00:00Z") for visitor in ("v1", "v2")
    ]
    write_text(pages / "media_id=007/1.json", json.dumps(historical_events))
    write_text(
        pages / f"start_date={day(1)}/media_id=007/1.json", json.dumps(next_day_events)
    )
    write_text(
        documents / "media_id=007/1.json", json.dumps({"name": "Intro", "duration": 10})
    )
    write_text(tracked, json.dumps({"media_id": "007", "channel": "Web"}))

    run("bootstrap", "--pages", pages)
    input_args = ["--pages", pages, "--documents", documents, "--tracked", tracked]
    run("nightly", *input_args, "--day", day(1), "--strict")
    run("refresh-dashboard", "--output", tmp_path / "dashboard")
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "dashboard")),
        [
            ("monthly_plays", "Intro", "2024-03", 3.0),
            ("channel_rate", "Web", None, 75.0),
            ("top_countries", None, None, 100.0),
        ],
    )

    run(
        "analyze",
        "play-rate-by-channel",
        "--last-day",
        day(0),
        "--output",
        tmp_path / "rate",
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "rate")), [("Web", 50.0)])

    run("follow", "page-landing", "--source", pages)
    date_args = ["--first-day", day(1), "--last-day", day(1)]
    run("export", "--tracked", tracked, *date_args, "--to", tmp_path / "export")
    assert (
        spark.read.json(str(tmp_path / f"export/events_{day(1)}_to_{day(1)}")).count()
        == 2
    )

    capsys.readouterr()
    run("sql", "SELECT sum(watch_time) FROM fact_visitor_engagement_daily")
    assert "15.0" in capsys.readouterr().out


def test_maintenance_commands_on_restored_lake(run, lake, awkward):
    lines_path = awkward / "raw_event_lines.parquet"
    run("restore", "--snapshot", awkward)
    run("build-summary")
    run("refresh-summary", "--lines", lines_path)
    run("refresh-visitors")
    run("refresh-visitors", "--lines", lines_path)
    run("merge-late", "--lines", lines_path)
    run("compact")

    events = lake.read_events()
    visitor_ids = (
        events.dropna(subset=["visitor_id", "event_timestamp"])
        .select("visitor_id")
        .distinct()
    )
    assert_same_rows(open_visitor_table(lake).read().select("visitor_id"), visitor_ids)
    expected = (
        connect(awkward).sql(duckdb_sql("media_daily_incremental_refresh")).fetchall()
    )
    assert_same_rows(EngagementSummary(lake).read(), [row[:-1] for row in expected])


def test_dashboard_refresh_fails_without_events(run):
    with pytest.raises(FileNotFoundError):
        run("refresh-dashboard")


def test_analysis_error_names_missing_option(run):
    with pytest.raises(MissingOption, match="--tracked"):
        run("analyze", "event-gaps")


def test_analyses_require_only_supported_inputs():
    tables = {"events", "media_days", "media", "pages", "lines", "documents", "tracked"}
    for name, function in ANALYSES.items():
        parameters = inspect.signature(function).parameters.values()
        required = {param.name for param in parameters if param.default is param.empty}
        assert required <= tables | {"cutoff", "folder"}, name


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.build_parser().parse_args([command, "--help"])
    assert exc_info.value.code == 0
    assert f"playtally {command}" in capsys.readouterr().out
