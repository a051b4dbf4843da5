"""Quoting and escaping for SQL identifiers and string literals."""

from __future__ import annotations

from collections.abc import Iterable


def identifier(name: str) -> str:
    """Quote a column name with backticks, so that it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def format_identifiers(names: Iterable[str]) -> str:
    """Return a comma-separated list of quoted column names."""
    return ", ".join(map(identifier, names))


def text_literal(text: str) -> str:
    """Return an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def string_array_literal(values: Iterable[str]) -> str:
    """Return a SQL array of string literals."""
    return f"array({', '.join(map(text_literal, values))})"
