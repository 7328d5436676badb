"""Unique name generation, and SQL escaping for identifiers and literals that come from data."""

from __future__ import annotations

import uuid


def generate_unique_name(prefix: str) -> str:
    """Return an identifier that starts with ``prefix`` and is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def quoted(name: str) -> str:
    """Quote a column name so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def to_sql_literal(text: str) -> str:
    """Return ``text`` as an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
