"""Run any job from the command line: `txforge <job> --help` shows what it takes.

A job's required parameters are positional arguments, and the others are options of the same name.
"""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Mapping, Sequence
from datetime import date

from txforge import catalog
from txforge.catalog import Job
from txforge.domain import FraudRules
from txforge.session import build_session
from txforge.sources.files import write_parquet

_RULES_PARAM = "rules"
_RULE_NAMES = [field.name for field in dataclasses.fields(FraudRules)]


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run the job named in `argv`, then write its result to Parquet or show a preview."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    result_dir = options.pop("result_dir")
    if _RULES_PARAM in inspect.signature(job).parameters:
        options[_RULES_PARAM] = FraudRules(
            **{name: options.pop(name) for name in _RULE_NAMES}
        )

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("txforge").setLevel(logging.INFO)
    result_df = job(build_session(f"txforge {job.__name__}"), **options)
    if result_dir:
        write_parquet(result_df, result_dir)
    else:
        result_df.show()


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, defaulting to the jobs in the catalog."""
    parser = argparse.ArgumentParser(prog="txforge", description=__doc__)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in (jobs or catalog.jobs()).items():
        docstring = inspect.getdoc(job)
        summary = docstring.partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=docstring)
        _add_parameters(subparser, job)
        subparser.add_argument(
            "--result-dir", help="a new folder for the returned rows, as Parquet"
        )
        subparser.set_defaults(job=job)
    return parser


def _add_parameters(
    parser: argparse.ArgumentParser, target: Job | type[FraudRules]
) -> None:
    type_hints = typing.get_type_hints(target)
    for name, parameter in inspect.signature(target).parameters.items():
        if name == _RULES_PARAM:
            _add_parameters(parser, FraudRules)
        elif parameter.default is not parameter.empty:
            flag = f"--{name.replace('_', '-')}"
            help_text = "default: %(default)s"
            parser.add_argument(
                flag,
                default=parameter.default,
                help=help_text,
                **_get_argument_kwargs(type_hints[name]),
            )
        elif name != "spark":
            parser.add_argument(name)


def _get_argument_kwargs(type_: object) -> dict[str, object]:
    """Return the `add_argument` keyword arguments for parsing a value of the given type."""
    if type_ is bool:
        return {"action": argparse.BooleanOptionalAction}
    if type_ is date:
        return {"type": date.fromisoformat}
    if typing.get_origin(type_) is Sequence:
        return {"nargs": "+", **_get_argument_kwargs(*typing.get_args(type_))}
    return {"type": type_ if type_ in (int, float) else str}
