"""Reference implementations of the plans in plain DuckDB SQL.

The statements favor clarity over scalability, and the tests compare each plan's output with its
statement's result. They expect the standard tables as views, and may use the CTEs defined in
``sql/_shared.sql``.
"""

from __future__ import annotations

from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


def load_statements(folder: Path = SQL_FOLDER) -> dict[str, str]:
    """Return a complete statement for every ``<plan>.sql`` in a folder, keyed by plan name."""
    return {
        path.stem: with_shared_relations(path.read_text(encoding="utf-8"))
        for path in sorted(folder.glob("[a-z]*.sql"))
    }


def with_shared_relations(query: str) -> str:
    """Prepend the shared CTE definitions to a SELECT query."""
    shared_ctes = (SQL_FOLDER / "_shared.sql").read_text(encoding="utf-8")
    return f"{shared_ctes}SELECT * FROM (\n{query})"
