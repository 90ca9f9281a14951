"""Helpers for building safely escaped Spark SQL fragments.

Wide feature tables are written as SQL expressions, because parsing one string is far cheaper than
building the same expression through many Py4J calls.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Mapping
from numbers import Integral

from pyspark.sql import Column
from pyspark.sql.functions import expr


def ident(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def named(expression: str, name: str) -> Column:
    """Alias a SQL expression. Names containing ``$`` bypass the SQL parser to avoid ``${variable}`` substitution."""
    return (
        expr(expression).alias(name)
        if "$" in name
        else expr(f"{expression} AS {ident(name)}")
    )


def literal(value: str | float | bool | None) -> str:
    """Format a value as a SQL literal, preserving float precision and escaping strings."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            "'"
            + re.sub(r"['\\$]", lambda match: f"\\u{ord(match[0]):04x}", value)
            + "'"
        )
    if isinstance(value, Integral):
        return f"({value})"
    return (
        f"({float(value)!r}D)" if math.isfinite(value) else f"double('{float(value)}')"
    )


def array_of(expressions: Iterable[str], element_type: str = "double") -> str:
    """Build a SQL array from the expressions, casting each to ``element_type``."""
    items = ", ".join(
        f"cast({expression} AS {element_type})" for expression in expressions
    )
    return f"array({items})" if items else f"cast(array() AS array<{element_type}>)"


def weighted_sum(
    expressions: Iterable[str], weights: Iterable[float], offset: float = 0.0
) -> str:
    """Build SQL for the weighted sum of the expressions plus ``offset``, omitting zero-weight terms."""
    terms = [
        f"({term}) * {literal(float(weight))}"
        for term, weight in zip(expressions, weights)
        if weight
    ]
    return "(" + " + ".join([*terms, literal(float(offset))]) + ")"


def lookup(mapping: Mapping, key_expr: str, value_type: str = "double") -> str:
    """Build SQL that looks up ``key_expr`` in a small map literal, yielding null for missing keys."""
    pairs = ", ".join(
        f"{literal(key)}, {literal(value)}" for key, value in mapping.items()
    )
    return f"cast({f'try_element_at(map({pairs}), {key_expr})' if mapping else 'NULL'} AS {value_type})"
