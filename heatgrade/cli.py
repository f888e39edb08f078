"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import json
import logging
import types
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from typing import Any, Literal, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from heatgrade.catalog import discover_jobs
from heatgrade.operators.access import AccessDenied
from heatgrade.parameters import ParameterError, get_required_parameters
from heatgrade.period import Period
from heatgrade.plans.reports.areas import AreaRequest
from heatgrade.plans.reports.custom_sql import SqlReport
from heatgrade.plans.reports.issuing import ReportRequest
from heatgrade.plans.reports.suite import ReportDefinition
from heatgrade.session import build_session
from heatgrade.sources.scratch import cleaning_up
from heatgrade.sources.sinks import FORMAT_OPTIONS, store
from heatgrade.sources.validation import SourceError

PREVIEW_ROWS = 20

# Maps each parameter type to the function that parses its command-line value.
_ARGUMENT_PARSERS: dict[Any, Callable[[str], Any]] = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    Period: Period.parse,
    Mapping: json.loads,
    SqlReport: SqlReport.from_file,
    ReportDefinition: ReportDefinition.from_folder,
    ReportRequest: ReportRequest.from_json,
    AreaRequest: AreaRequest.from_json,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and either save its result or show the first rows."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    data_dir = options.pop("data_dir")
    save_to = options.pop("save_to")
    file_format = options.pop("save_as")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("heatgrade").setLevel(logging.INFO)
    with cleaning_up():
        try:
            result_df = job(build_session(), data_dir, **options)
        except (ParameterError, AccessDenied, SourceError) as error:
            parser.exit(2, f"{parser.prog}: {error}\n")
        if save_to:
            store(result_df, save_to, job.__name__, file_format=file_format)
        else:
            result_df.show(PREVIEW_ROWS)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="heatgrade", description="Run one job.")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in sorted(discover_jobs().items()):
        description = inspect.getdoc(job).replace("%", "%%")
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder of the source tables")
        subparser.add_argument(
            "--save-to", metavar="DIR", help="write the result to DIR/" + name
        )
        subparser.add_argument(
            "--save-as", choices=list(FORMAT_OPTIONS), default="parquet"
        )
        _add_job_arguments(subparser, job)
    return parser


def _add_job_arguments(
    subparser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    annotations = get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.kind is parameter.KEYWORD_ONLY:
            subparser.add_argument(
                "--" + name.replace("_", "-"),
                default=argparse.SUPPRESS,
                required=name in get_required_parameters(job),
                **_get_argument_options(annotations[name]),
            )


def _get_argument_options(annotation: Any) -> dict[str, Any]:
    """Return the argparse options for a type annotation. Unions use their first type."""
    if get_origin(annotation) is types.UnionType:
        return _get_argument_options(get_args(annotation)[0])
    if get_origin(annotation) is Sequence:
        return {"nargs": "+", **_get_argument_options(get_args(annotation)[0])}
    if get_origin(annotation) is Literal:
        return {"choices": get_args(annotation)}
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    return {"type": _ARGUMENT_PARSERS[get_origin(annotation) or annotation]}
