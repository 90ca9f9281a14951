"""String column expressions for paths, keys and tokenization."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    create_map,
    instr,
    lit,
    lower,
    overlay,
    regexp_extract_all,
    substring_index,
    translate,
    try_element_at,
    when,
)

TOKEN = r"[\p{L}\p{N}_]{2,}"


def file_name(path: Column | str) -> Column:
    """Return the part of a path after its last slash."""
    return substring_index(path, "/", -1)


def before_first(text: Column | str, separator: str) -> Column:
    """Return the text before the first ``separator``, or the whole string if there is none."""
    return substring_index(text, separator, 1)


def remove_first(text: Column, substring: str) -> Column:
    """Remove the first occurrence of ``substring``."""
    start = instr(text, substring)
    return when(
        start > 0, overlay(text, lit(""), start, lit(len(substring)))
    ).otherwise(text)


def slug_url(name: Column | str, template: str) -> Column:
    """Replace spaces in ``name`` with hyphens and substitute the result for ``{}`` in ``template``."""
    prefix, _, suffix = template.partition("{}")
    return concat(lit(prefix), translate(name, " ", "-"), lit(suffix))


def recode(value: Column, mapping: Mapping, keep_unmapped: bool = False) -> Column:
    """Replace values using a small static mapping. Unmapped values become null unless ``keep_unmapped`` is set."""
    if not mapping:
        return value if keep_unmapped else lit(None)
    lookup = create_map(*[lit(item) for pair in mapping.items() for item in pair])
    mapped = try_element_at(lookup, value)
    return coalesce(mapped, value) if keep_unmapped else mapped


def yes_no_flag(column: str) -> Column:
    """Map exact matches of ``Yes`` to 1 and ``No`` to 0. All other values become null."""
    return recode(col(column), {"Yes": 1, "No": 0})


def word_tokens(text: Column | str) -> Column:
    """Extract lowercase tokens of two or more Unicode letters, digits or underscores."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(TOKEN), 0)
