"""Helpers for composing Spark SQL expressions.

Row-level logic is written as SQL strings, so the same expression works in `selectExpr`, in
`where` and inside a lambda, and a wide projection needs only one JVM call per column.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Escape dollar signs to prevent the parser's ${...} variable substitution.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def literal(value: str | float | bool | None) -> str:
    """Format `value` as a SQL literal. Safe for any string, including values from the input data."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return str(value).upper()
    if isinstance(value, int):
        return f"{value}L"
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    return f"'{value.translate(_ESCAPES)}'"


def quoted(name: str) -> str:
    """Quote an arbitrary string as a column identifier."""
    return f"`{name.replace('`', '``')}`"


def array(items: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(items)})"


def sum_terms(terms: Iterable[str]) -> str:
    """Sum the given double expressions in order. Starting from zero also normalizes -0.0 to 0.0."""
    return " + ".join(["0D", *terms])


def alias_exprs(expressions: Mapping[str, str]) -> list[str]:
    """Alias each expression to its key."""
    return [f"{expression} AS {name}" for name, expression in expressions.items()]


def struct(**fields: str) -> str:
    """Build a struct with one field per keyword argument."""
    return f"struct({', '.join(alias_exprs(fields))})"


def to_columns(*expressions: str) -> list[Column]:
    """Convert SQL strings to Columns for methods that do not accept SQL, such as `agg` and `orderBy`."""
    return [expr(expression) for expression in expressions]
