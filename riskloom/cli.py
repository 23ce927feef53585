"""Command-line interface: `python -m riskloom JOB --data FOLDER [options]`.

Each job is exposed as a subcommand, with its keyword parameters as options. In the CLI, `--as-of`
defaults to the current UTC time so that commands read the latest snapshots.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from riskloom.functions.times import utc_now
from riskloom.models.scoring import NoModelError
from riskloom.models.settings import TreeSettings
from riskloom.operators.keys import KeyViolationError
from riskloom.plans import (
    audits,
    evaluation,
    exploration,
    features,
    ingestion,
    lifecycle,
    monitoring,
    retrieval,
    serving,
    store,
    training,
    workflow,
)
from riskloom.schemas import MissingColumnError
from riskloom.session import build_session
from riskloom.streaming import features as live_features
from riskloom.streaming import ingestion as live_ingestion
from riskloom.streaming import monitoring as live_monitoring
from riskloom.streaming import serving as live_serving

JOB_MODULES = (
    workflow,
    ingestion,
    exploration,
    features,
    store,
    retrieval,
    audits,
    training,
    lifecycle,
    serving,
    evaluation,
    monitoring,
    live_ingestion,
    live_features,
    live_serving,
    live_monitoring,
)

# Errors caused by user input, reported as a message without a traceback.
USER_ERRORS = (
    FileNotFoundError,
    KeyViolationError,
    MissingColumnError,
    NoModelError,
    exploration.NotAQueryError,
)


def moment(text: str) -> datetime:
    return utc_now() if text == "now" else datetime.fromisoformat(text)


# argparse settings by parameter type annotation. Any other type is parsed as JSON.
OPTION_TYPES = {
    "str": {"type": str},
    "int": {"type": int},
    "float": {"type": float},
    "date": {"type": date.fromisoformat},
    "datetime": {"type": moment, "metavar": "TIME|now"},
    "Sequence[date]": {"type": date.fromisoformat, "nargs": "+"},
    "Applicants": {"type": int, "nargs": "+"},
    "Folders": {"nargs": "+", "metavar": "FOLDER"},
    "TreeSettings": {
        "type": lambda text: TreeSettings(**json.loads(text)),
        "metavar": "JSON",
    },
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name: public functions whose first two parameters are `spark` and `data`."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data"]
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="riskloom", description="Credit-risk jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            required = parameter.default is parameter.empty
            defaults_to_now = parameter.name == "as_of"
            type_name = parameter.annotation.removesuffix(" | None")
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=required,
                default="now" if defaults_to_now else argparse.SUPPRESS,
                help=(
                    None
                    if required
                    else f"default: {'now' if defaults_to_now else parameter.default}"
                ),
                **OPTION_TYPES.get(type_name, {"type": json.loads, "metavar": "JSON"}),
            )
        subparser.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="else print this many rows of it"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = discover_jobs()[options.pop("job")]
    output = options.pop("output")
    n_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    try:
        result = job(build_session(), **options)
    except USER_ERRORS as error:
        raise SystemExit(f"riskloom {job.__name__}: {error}") from error
    if output:
        result.write.parquet(output)
    else:
        result.show(n_rows, truncate=False)
