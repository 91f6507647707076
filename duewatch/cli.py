"""Command-line interface with one subcommand per job and one option per job parameter."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

from duewatch.modelling.settings import Effort, Settings
from duewatch.plans import (
    accounts,
    champions,
    csv_loads,
    datasets,
    evaluation,
    extraction,
    features,
    invoices,
    models,
    previews,
    production,
    refresh,
    reports,
    retraining,
    scoring,
)
from duewatch.session import build_session
from duewatch.sources.database import DatabaseView
from duewatch.streaming import ingest, monitoring, rescoring
from duewatch.streaming.feeds import Pace

_JOB_MODULES = (
    extraction,
    csv_loads,
    invoices,
    accounts,
    features,
    datasets,
    models,
    retraining,
    previews,
    champions,
    production,
    scoring,
    evaluation,
    reports,
    refresh,
    ingest,
    monitoring,
    rescoring,
)


def _json_parser(config_class: type) -> Callable[[str], object]:
    return lambda text: config_class(**json.loads(text))


# Maps each job parameter to its value parser and help text.
_OPTIONS: dict[str, tuple[Callable[[str], object], str]] = {
    "data_dir": (str, "folder with the input tables"),
    "out_dir": (
        str,
        "folder for what the job saves; give the same one again to resume",
    ),
    "invoices_dir": (
        str,
        "folder with the invoices, such as a recent snapshot, if not --data-dir",
    ),
    "model_dir": (str, "folder of a saved model"),
    "tokenizer_dir": (str, "folder of vocabulary files; by default $TOKENIZER_DIR"),
    "as_of": (date.fromisoformat, "the day to work as of, YYYY-MM-DD"),
    "extracted_at": (datetime.fromisoformat, "local time to stamp on the rows"),
    "refreshed_at": (
        datetime.fromisoformat,
        "local time by which invoices must have matured",
    ),
    "run_at": (datetime.fromisoformat, "local time of the scoring run"),
    "run_dates": (
        lambda text: [date.fromisoformat(day) for day in text.split(",")],
        "days to replay, separated by commas",
    ),
    "feature_set": (str, "name of a list in feature_lists"),
    "effort": (
        _json_parser(Effort),
        'less than the full search effort, such as {"trials": 20}',
    ),
    "settings": (_json_parser(Settings), "model settings as JSON"),
    "pace": (
        _json_parser(Pace),
        'stream pace as JSON, such as {"interval": "5 minutes"}',
    ),
    # Read from a file to keep the password out of the process list.
    "view": (
        lambda path: _json_parser(DatabaseView)(Path(path).read_text()),
        "JSON file that describes a database view to read instead of the input table",
    ),
    "smoothing": (float, "weight of the overall rate in each text's rate, in rows"),
    "fraction": (float, "share of the companies to draw"),
    "per_state": (int, "companies to list for each state"),
    "draws": (int, "number of bootstrap draws"),
    "seed": (int, "seed of the random choice"),
}

# Required so that a scheduled run never defaults to a sample date or an unspecified directory.
_REQUIRED_OPTIONS = {
    "data_dir",
    "out_dir",
    "as_of",
    "extracted_at",
    "refreshed_at",
    "run_at",
    "run_dates",
}

_JOB_SIGNATURE_PREFIXES = (["spark", "data_dir"], ["spark", "out_dir"])


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs defined in ``modules``, keyed by name.

    A job is a public function that takes ``spark`` first, then ``data_dir`` or ``out_dir``.
    """
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] in _JOB_SIGNATURE_PREFIXES
    }


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build the argument parser, with a subcommand for each job."""
    parser = argparse.ArgumentParser(prog="duewatch", description="Run one job.")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        summary = inspect.getdoc(job).splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=summary, description=inspect.getdoc(job)
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--result", help="write the returned rows to this new Parquet folder"
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            parse_value, help_text = _OPTIONS[parameter.name]
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=parse_value,
                help=help_text,
                required=parameter.name in _REQUIRED_OPTIONS,
                default=argparse.SUPPRESS,
            )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    """Run a job, then write its output to ``--result`` or show the first rows."""
    options = vars(build_parser(modules).parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("result")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("duewatch").setLevel(logging.INFO)
    result_df = job(build_session(), **options)
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show()
