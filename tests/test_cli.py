"""Tests for CLI argument parsing and the README job list."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from txforge.catalog import jobs
from txforge.cli import build_parser


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in jobs() if f"`{name}`" not in readme] == []


def test_options_are_parsed_as_job_parameter_types():
    parse = build_parser().parse_args
    options = parse(
        ["generate_transactions", "data", "--origin", "2020-02-29", "--radius", "2"]
    )
    assert (options.origin, options.radius, options.n_days) == (
        date(2020, 2, 29),
        2.0,
        182,
    )
    assert parse(["approx_radius_sweep", "data", "--radii", "3", "4"]).radii == [3, 4]
    with pytest.raises(SystemExit):
        parse(["radius_pairs"])
