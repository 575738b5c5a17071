"""Command-line interface. Each command's options are derived from its function signature."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

import playtally
from playtally.commands import (
    ANALYSES,
    COMMANDS,
    COMMANDS_WITH_OUTCOMES,
    STREAMS,
    MissingOption,
)
from playtally.jobs.daily import IncompleteDay
from playtally.jobs.erasure import IncompleteErasure
from playtally.registry import discover_named_queries
from playtally.session import build_session, release_scratch
from playtally.sources.lake import DEFAULT_BUCKETS, DEFAULT_DATABASE, Lake
from playtally.sources.tables import collect_distinct_values

_DAY = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}


def seconds(text: str) -> timedelta:
    """Parse an option value as a duration in seconds."""
    return timedelta(seconds=float(text))


_OPTIONS = {
    "pages": {"help": "location of the landed event pages"},
    "documents": {"help": "location of the landed video documents"},
    "tracked": {"help": "location of the list of tracked videos"},
    "lines": {"help": "location of raw event lines"},
    "records": {"help": "Parquet table of raw video records (default: the raw store)"},
    "snapshot": {"help": "folder with a Parquet copy of each table"},
    "source": {"help": "location that the stream watches"},
    "to": {"help": "folder that receives the export"},
    "day": {**_DAY, "help": "the day to work on"},
    "first_day": {**_DAY, "help": "first day of the range"},
    "last_day": {**_DAY, "help": "last day of the range, included"},
    "cutoff": {
        **_DAY,
        "help": "models learn from the days before this one (default: today)",
    },
    "unseen_since": {
        **_DAY,
        "help": "visitors with no row from this day on have lapsed",
    },
    "strict": {
        "action": "store_true",
        "help": "fail unless all fetch runs of the day succeeded",
    },
    "days_per_step": {
        "type": int,
        "help": "days loaded between two records of progress",
    },
    "every": {
        "type": seconds,
        "help": "keep running, looking for files every so many seconds",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subparser for each command."""
    positionals = {
        "analysis": {"choices": ANALYSES},
        "stream": {"choices": STREAMS},
        "query": {"choices": sorted(discover_named_queries())},
        "statement": {"help": "the SQL text"},
    }
    parser = argparse.ArgumentParser(prog="playtally", description=playtally.__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for command, handler in COMMANDS.items():
        help_text = inspect.getdoc(handler).replace("``", "")
        subparser = subparsers.add_parser(
            command, help=help_text.splitlines()[0], description=help_text
        )
        signature = inspect.signature(handler)
        for name, parameter in signature.parameters.items():
            if name == "lake":
                _add_lake_options(subparser)
            elif name in positionals:
                positional_kwargs = {"help": "one of: %(choices)s", **positionals[name]}
                subparser.add_argument(name, metavar=name.upper(), **positional_kwargs)
            elif name != "spark":
                required = parameter.default is parameter.empty
                option_kwargs = (
                    {"required": True} if required else {"default": parameter.default}
                )
                subparser.add_argument(
                    f"--{name.replace('_', '-')}", **option_kwargs, **_OPTIONS[name]
                )
        if signature.return_annotation is DataFrame:
            subparser.add_argument(
                "--output", help="new folder for the whole result, as Parquet"
            )
            subparser.add_argument(
                "--show", type=int, default=20, help="rows to print otherwise"
            )
        if command in COMMANDS_WITH_OUTCOMES:
            help_text = "end with status 0 even if a day failed"
            subparser.add_argument(
                "--allow-failures", action="store_true", help=help_text
            )
    return parser


def run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a parsed command, and write or print its result."""
    handler = COMMANDS[arguments.command]
    params = {**vars(arguments), "spark": spark}
    if "lake" in params:
        lake_options = {
            name: params[name] for name in ("database", "raw", "curated", "buckets")
        }
        params["lake"] = Lake(spark, arguments.lake, **lake_options)
    result = handler(
        **{name: params[name] for name in inspect.signature(handler).parameters}
    )
    if result is None:
        return
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(arguments.show, truncate=60)
    if arguments.command in COMMANDS_WITH_OUTCOMES and not arguments.allow_failures:
        failed_days = collect_distinct_values(
            result.filter(result["outcome"] == "failed"), "event_date"
        )
        if failed_days:
            raise IncompleteDay(
                f"These days failed: {', '.join(map(str, failed_days))}."
            )


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, exiting with a non-zero status on failure."""
    parser = build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(playtally.__name__).setLevel(logging.INFO)
    spark = build_session(f"playtally {arguments.command}")
    try:
        run(spark, arguments)
    except MissingOption as error:
        parser.error(str(error))
    except (IncompleteDay, IncompleteErasure) as error:
        parser.exit(1, f"{error}\n")
    finally:
        release_scratch()


def _add_lake_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("lake")
    group.add_argument("--lake", required=True, help="root folder of the installation")
    group.add_argument("--raw", help="folder of the raw zone (default: LAKE/raw)")
    group.add_argument(
        "--curated", help="folder of the curated zone (default: LAKE/curated)"
    )
    group.add_argument(
        "--database", default=DEFAULT_DATABASE, help="schema in the catalog"
    )
    group.add_argument(
        "--buckets",
        type=int,
        default=DEFAULT_BUCKETS,
        help="folders of each keyed table",
    )
