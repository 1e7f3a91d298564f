"""Helpers for quoting identifiers and escaping literals in Spark SQL expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Format text as an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def string_array_literal(values: Iterable[str]) -> str:
    """Format strings as a SQL array literal."""
    return f"array({', '.join(map(text_literal, values))})"


def double_literal(number: float) -> str:
    """Format a number as a SQL double literal without losing precision."""
    return f"double('{float(number)!r}')"


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in `select` or `agg`."""
    return [column.alias(name) for name, column in columns.items()]
