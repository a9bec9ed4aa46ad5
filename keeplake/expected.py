"""Independent DuckDB reference queries for validating Spark job results.

A job's query is in ``sql/<job name>.sql`` next to its module. A ``-- uses: a, b`` line includes
shared relations from ``keeplake/sql``, which may have their own dependencies. A ``-- omits: c``
line lists columns that SQL cannot reproduce, such as the run timestamp or a model prediction.
"""

from __future__ import annotations

import inspect
from pathlib import Path

from keeplake.jobs import Job

_SHARED_SQL_DIR = Path(__file__).parent / "sql"


def expected_sql(job: Job, name: str | None = None) -> str | None:
    """Return the job's self-contained reference query, or None if it has no SQL equivalent.

    ``name`` selects another query next to the job, such as the exact metrics the job estimates.
    """
    path = Path(inspect.getfile(job)).parent / "sql" / f"{name or job.__name__}.sql"
    return with_shared_relations(path.read_text()) if path.exists() else None


def with_shared_relations(query: str) -> str:
    """Prepend the shared relations that ``query`` uses as CTEs."""
    relations = _find_referenced_relations(query)
    if not relations:
        return query
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in relations.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{query}\n)"


def omitted_columns(query: str) -> list[str]:
    """Return the result columns listed in the query's ``-- omits:`` lines."""
    return _parse_marker_values(query, "-- omits:")


def _find_referenced_relations(query: str) -> dict[str, str]:
    relations: dict[str, str] = {}
    for name in _parse_marker_values(query, "-- uses:"):
        sql = (_SHARED_SQL_DIR / f"{name}.sql").read_text()
        relations |= _find_referenced_relations(sql) | {name: sql}
    return relations


def _parse_marker_values(query: str, marker: str) -> list[str]:
    lines = [
        line.removeprefix(marker)
        for line in query.splitlines()
        if line.startswith(marker)
    ]
    return " ".join(lines).replace(",", " ").split()
