"""Reference implementations of jobs in plain DuckDB SQL.

Jobs are optimised for scale: they pre-aggregate, salt keys and avoid pairwise joins. The SQL next
to a job defines its output without these optimisations, so it serves as both a readable
specification and the test oracle. It expects each input table as a view of the same name.
"""

import sys
from collections.abc import Callable
from importlib import resources


def with_definitions(statement: str) -> str:
    """Prepend the shared definitions, such as ``reports`` and ``cases``, to a statement."""
    definitions = (
        resources.files("beatbook.plans").joinpath("definitions.sql").read_text("utf-8")
    )
    return f"{definitions}SELECT * FROM (\n{statement}\n)"


def sql_for(job: Callable) -> str | None:
    """Return the complete reference SQL for ``job``, or None if it has no SQL equivalent.

    The body comes from ``<job>.sql`` next to the job's module, or that module's ``<JOB>_SQL``.
    """
    module = sys.modules[job.__module__]
    package_dir = resources.files(module.__package__) if module.__package__ else None
    sql_file = package_dir and package_dir.joinpath(f"{job.__name__}.sql")
    inline_sql = getattr(module, f"{job.__name__.upper()}_SQL", None)
    body = (
        sql_file.read_text("utf-8") if sql_file and sql_file.is_file() else inline_sql
    )
    return with_definitions(body) if body else None
