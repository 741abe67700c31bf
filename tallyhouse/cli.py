"""Command-line interface for running any registered job by name."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from tallyhouse.ingest.feeds import FEEDS
from tallyhouse.jobs import JOBS
from tallyhouse.session import build_session
from tallyhouse.sources.inbox import CHANNELS
from tallyhouse.sources.jdbc import Database
from tallyhouse.streaming.sinks import TriggerConfig


def _load_database_config(path: str) -> Database:
    return Database(**json.loads(Path(path).read_text("utf-8")))


def _parse_pace(text: str) -> TriggerConfig:
    return TriggerConfig(**json.loads(text))


# argparse settings for each job parameter, keyed by parameter name.
_OPTIONS = {
    "data_dir": {
        "help": "the folder with the input tables, or the output folder of a load"
    },
    "landing_dir": {"help": "the folder with the landed files"},
    "output_dir": {"help": "the folder to keep tables in; by default a fresh one"},
    "store_dir": {"help": "the output folder of a rebuild"},
    "sql": {"help": "a Spark SQL query"},
    "feeds": {"nargs": "+", "choices": list(FEEDS)},
    "feed": {"choices": list(FEEDS)},
    "channels": {"nargs": "+", "choices": CHANNELS},
    "load_ids": {
        "nargs": "+",
        "type": int,
        "help": "the failed loads to retry; by default all",
    },
    "corrected": {
        "nargs": "+",
        "type": int,
        "help": "failed loads whose input was corrected",
    },
    "announced_in": {
        "metavar": "DIR",
        "help": "a data folder whose feed_loads gives the stamps",
    },
    "max_promise_days": {"type": float, "help": "longer promises count as missing"},
    "publish_orphans": {"action": argparse.BooleanOptionalAction},
    "first_before": {"metavar": "STAMP"},
    "by": {"nargs": "+", "metavar": "COLUMN"},
    "filters": {
        "type": json.loads,
        "help": 'the values to keep, as in {"season": ["Fall"]}',
    },
    "database": {
        "type": _load_database_config,
        "help": "a JSON file with its url and properties",
    },
    "table": {"help": "the name of the database table"},
    "test_from": {"type": date.fromisoformat, "metavar": "DATE"},
    "pace": {
        "type": _parse_pace,
        "help": 'as in {"files_per_batch": 100, "interval": "1 minute"}',
    },
}


def _add_job_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        required = parameter.default is inspect.Parameter.empty
        arg_name = (
            parameter.name if required else f"--{parameter.name.replace('_', '-')}"
        )
        parser.add_argument(arg_name, **_OPTIONS[parameter.name])
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    parser.add_argument(
        "--save", default=None, metavar="DIR", help="write the result as Parquet"
    )
    parser.add_argument(
        "--fail-if",
        default=None,
        metavar="CONDITION",
        help="exit with an error if a result row meets this SQL condition, as in 'NOT keys_valid'",
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Run a job by its name."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name,
            help=doc.splitlines()[0],
            description=doc,
            argument_default=argparse.SUPPRESS,
        )
        _add_job_arguments(job_parser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and print or save its result."""
    options = vars(build_parser().parse_args(argv))
    name, show_rows, save_dir, fail_if = map(
        options.pop, ("job", "show", "save", "fail_if")
    )
    logging.basicConfig(stream=sys.stderr, format="%(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    result_df = JOBS[name](build_session(), **options)
    if save_dir:
        result_df.write.parquet(save_dir)
    else:
        result_df.show(show_rows, truncate=False)
    if fail_if and not result_df.filter(fail_if).isEmpty():
        sys.exit(f"{name} has rows where {fail_if}")
