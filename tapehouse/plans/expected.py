"""Expected job results, defined independently as DuckDB SQL over the input tables.

``sql`` has one file per job with a deterministic result. ``sql/supporting`` contains the shared
views and the exact reference values used to validate approximate or non-deterministic results.
"""

from __future__ import annotations

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def job_names() -> list[str]:
    """Return the names of the jobs that have an exact expected result."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if entry.is_file()
    )


def with_shared_views(query: str) -> str:
    """Wrap ``query`` in a single statement with the shared views in scope."""
    return f"{_read('supporting/shared_views')}SELECT * FROM (\n{query})"


def expected_sql(job_name: str) -> str:
    """Return the SQL query for a job's expected result."""
    return with_shared_views(_read(job_name))


def supporting_sql(name: str) -> str:
    """Return the named supporting SQL query."""
    return with_shared_views(_read(f"supporting/{name}"))


def _read(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
