"""Strict parsing of strings into typed values. Malformed input yields null instead of raising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, regexp_extract, replace, when

from tallyworks.functions.sqltext import ident, literal

INTEGER = r"\A[+-]?[0-9]+\z"
DECIMAL = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
ISO_DAY = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(T|\z)"
BOOLEAN = r"(?i)\A(true|false)\z"

_PATTERNS = {
    "int": INTEGER,
    "bigint": INTEGER,
    "double": DECIMAL,
    "date": ISO_DAY,
    "boolean": BOOLEAN,
}


def parse_sql(text: str, data_type: str) -> str:
    """Build SQL that parses the expression ``text`` as a string, int, bigint, double, date or boolean.

    This is stricter than a cast, which would accept `` 7`` as a number, ``2022-1`` as a date and
    ``y`` as true. Any time component after a date is ignored.
    """
    if data_type == "string":
        return text
    value = f"left({text}, 10)" if data_type == "date" else text
    return f"if({text} RLIKE {literal(_PATTERNS[data_type])}, try_cast({value} AS {data_type}), NULL)"


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value.cast("double")) < float("inf"), value)


def coerce_numeric(column: str) -> Column:
    """Trim spaces and parse the column as a double. Malformed or non-finite values become null."""
    return finite_or_null(expr(parse_sql(f"trim({ident(column)})", "double")))


def parse_grouped_number(text: Column) -> Column:
    """Parse a count with thousands separators, such as ``12,345``, ignoring surrounding whitespace."""
    digits = regexp_extract(replace(text, lit(",")), r"(?U)\A\s*([0-9]+)\s*\z", 1)
    return digits.try_cast("bigint")
