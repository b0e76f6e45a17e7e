"""Reference SQL statements that define each job's expected output, in the DuckDB dialect.

Each statement is stored next to its job's module as `<job name>.sql`. It is written for clarity
rather than scale, and the tests compare the job's output against it. Statements reference the
input tables by name and may use the views in `operators/shared_views.sql`.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_VIEWS_PATH = Path(__file__).parent / "operators" / "shared_views.sql"


def get_statement_path(job: Callable) -> Path:
    """Return the path to the reference SQL for `job`. The file may not exist."""
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")


def load_statement(job: Callable) -> str:
    """Load the complete reference SQL for `job` with its default parameters."""
    return with_shared_views(get_statement_path(job).read_text())


def with_shared_views(query: str) -> str:
    """Combine the shared view definitions and `query` into a complete statement."""
    return f"{_SHARED_VIEWS_PATH.read_text()}SELECT * FROM (\n{query})"
