"""Command-line interface: ``python -m trailwatch <job> <data_dir> [options]``.

Each job's keyword-only parameters are exposed as options, so ``as_of`` becomes ``--as-of``.
"""

from __future__ import annotations

import argparse
import inspect
import json
import re
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from pkgutil import resolve_name

from trailwatch.functions.times import as_utc
from trailwatch.operators.hunting import Search
from trailwatch.operators.reports import Selection
from trailwatch.plans.inputs import DataFolder
from trailwatch.plans.registry import JOBS, Job
from trailwatch.policy import Policy
from trailwatch.session import build_session

_DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def moment(text: str) -> datetime:
    """Parse ``now`` or an ISO 8601 date or timestamp, assuming UTC if no offset is given."""
    return datetime.now(UTC) if text == "now" else as_utc(datetime.fromisoformat(text))


def duration(text: str) -> timedelta:
    """Parse a duration such as 30s, 5m, 12h or 90d."""
    match = re.fullmatch(r"(\d+)([smhd])", text)
    if not match:
        raise ValueError(text)
    return timedelta(**{_DURATION_UNITS[match.group(2)]: int(match.group(1))})


def policy_file(path: str) -> Policy:
    """Load a policy from a JSON file whose settings override the defaults."""
    try:
        return Policy.from_json(Path(path).read_text(encoding="utf-8"))
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def importable(name: str) -> object:
    """Import an object by its qualified name, such as ``package.module:function``."""
    try:
        return resolve_name(name)
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def selection(document: str) -> Selection:
    """Parse workbook filters from JSON, such as ``{"users": ["ada"], "only_anomalies": true}``."""
    return Selection(**json.loads(document))


def searches(document: str) -> dict[str, Search]:
    """Parse named searches from JSON, such as ``{"drops": {"keywords": ["DROP"], "limit": 10}}``."""

    def parse_search(filters: dict) -> Search:
        time_bounds = {
            key: moment(filters[key]) for key in ("after", "until") if key in filters
        }
        return Search(**filters | time_bounds)

    return {
        name: parse_search(filters) for name, filters in json.loads(document).items()
    }


# argparse settings by type annotation. Parameters of other types are only available from Python.
_ARGPARSE_OPTIONS_BY_TYPE = {
    "str": {},
    "int": {"type": int, "metavar": "N"},
    "float": {"type": float, "metavar": "X"},
    "bool": {"action": argparse.BooleanOptionalAction},
    "datetime": {"type": moment, "metavar": "TIME"},
    "timedelta": {"type": duration, "metavar": "SPAN"},
    "Sequence[str]": {"nargs": "+", "metavar": "VALUE"},
    "Sequence[datetime]": {"type": moment, "nargs": "+", "metavar": "TIME"},
    "Policy": {"type": policy_file, "metavar": "JSON_FILE"},
    "Selection": {"type": selection, "metavar": "JSON"},
    "Mapping[str, Search]": {"type": searches, "metavar": "JSON"},
    "Mapping[str, str]": {"type": json.loads, "metavar": "JSON"},
    "Thresholds": {"type": json.loads, "metavar": "JSON"},
    "Model": {"type": importable, "metavar": "MODULE:FUNCTION"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="trailwatch", description="Analyse database audit logs."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        _add_arguments(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, then print the first rows of its result or export it in full."""
    args = build_parser().parse_args(argv)
    job = JOBS[args.job]
    parameters = inspect.signature(job).parameters
    args.data_dir = DataFolder(
        args.data_dir, args.live_log, args.history_log, args.feed_store
    )
    result_df = job(
        build_session(), **{k: v for k, v in vars(args).items() if k in parameters}
    )
    if args.sort:
        result_df = result_df.orderBy(*args.sort, ascending=False)
    if args.export:
        result_df.write.save(args.export, args.format)
    else:
        result_df.show(args.show, truncate=60)


def _add_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.add_argument("data_dir", help="the folder that holds the input tables")
    for name, parameter in inspect.signature(job).parameters.items():
        options = _ARGPARSE_OPTIONS_BY_TYPE.get(
            parameter.annotation.removesuffix(" | None")
        )
        if parameter.kind is parameter.KEYWORD_ONLY and options is not None:
            parser.add_argument("--" + name.replace("_", "-"), **options)
    log_group = parser.add_argument_group(
        "stored logs to read in place of the raw feeds"
    )
    log_group.add_argument("--live-log", default=None, metavar="PATH")
    log_group.add_argument("--history-log", default=None, metavar="PATH")
    log_group.add_argument("--feed-store", default=None, metavar="PATH")
    result_group = parser.add_argument_group("result")
    result_group.add_argument(
        "--sort", nargs="+", default=[], metavar="COLUMN", help="largest first"
    )
    result_group.add_argument(
        "--show", type=int, default=20, metavar="N", help="print the first N rows"
    )
    result_group.add_argument(
        "--export", default=None, metavar="PATH", help="write all to a new folder"
    )
    result_group.add_argument(
        "--format", choices=("parquet", "json"), default="parquet"
    )
