"""Helpers for safely quoting SQL identifiers and literals."""

from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote a column name so that it may contain any character."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Build a string literal. ``$`` is escaped because Spark would expand ``${...}`` as a variable."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def literals(texts: Iterable[str]) -> str:
    """Build comma-separated string literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(literal, texts))


def double_array(values: Iterable[float]) -> str:
    """Build an array of doubles. Spark constant-folds it and generates the same code for any values."""
    return f"CAST(split('{' '.join(repr(float(value)) for value in values)}', ' ') AS ARRAY<DOUBLE>)"
