"""Extract element text from a DataFrame of HTML pages using CSS selectors.

Each page is parsed once, in the task that reads it, regardless of the number of selectors. Downstream
steps (pairing fields, parsing numbers, auditing) use Spark array operations.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from html import unescape
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    lit,
    map_from_arrays,
    posexplode,
)

from tallyworks.functions.sqltext import ident

# HTML elements that have no content and no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Matches comments, scripts and styles, tags (captured), and declarations or truncated tags.
_MARKUP_RE = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style)(?=[\s/>]).*?(?:</\1\b[^>]*>|\Z)
           | (/?[a-z](?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>
           | [!?/a-z][^>]*>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Python rejects very long integer strings. Eight significant digits already exceed the Unicode range.
_NUMERIC_ENTITY_RE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

_SELECTOR_STEP_RE = re.compile(r"""(?:[^\s\[]|\[[^\]]*\])+""")
_CONDITION_RE = re.compile(
    r"""([.#]?)([\w-]+)|\[([\w-]+)(?:=["']?([^\]"']*)["']?)?\]"""
)


class _SelectorStep(NamedTuple):
    """A compound selector: the tag, classes and attributes that a single element must match."""

    tag: str | None
    classes: frozenset[str]
    attributes: tuple[tuple[str, str | None], ...]

    def matches(self, tag: str, attributes: Mapping[str, str]) -> bool:
        return (
            self.tag in (None, tag)
            and self.classes.issubset(attributes.get("class", "").split())
            and all(
                name in attributes and value in (None, attributes[name])
                for name, value in self.attributes
            )
        )


def _steps(selector: str) -> list[_SelectorStep]:
    steps = []
    for text in _SELECTOR_STEP_RE.findall(selector):
        tag, classes, attributes = None, set(), []
        for match in _CONDITION_RE.finditer(text):
            prefix, name, attribute, value = match.groups()
            if attribute:
                attributes.append((attribute.lower(), value))
            elif prefix == "#":
                attributes.append(("id", name))
            elif prefix == ".":
                classes.add(name)
            else:
                tag = name.lower()
        steps.append(_SelectorStep(tag, frozenset(classes), tuple(attributes)))
    if not steps or _CONDITION_RE.sub("", selector).strip():
        raise ValueError(
            f"only tag, class, id, attribute and descendant selectors are supported: {selector!r}"
        )
    return steps


class _Tag(NamedTuple):
    """A start or end tag. ``steps`` is a bitmask of the steps it matches across all selectors."""

    name: str
    is_end: bool
    has_content: bool
    steps: int


@dataclass(slots=True)
class _Element:
    """An element's match state: completed steps, steps its descendants can match, and its range of text segments."""

    name: str
    completed: int
    open_steps: int
    start: int
    end: int | None = None


def _parse_tag(steps: Sequence[_SelectorStep], text: str) -> _Tag:
    (name, *_), *raw_attributes = _ATTRIBUTE_RE.findall(text)
    name = name.lower()
    attributes = {
        key.lower(): _decode_entities("".join(value))
        for key, *value in reversed(raw_attributes)
    }
    # A trailing slash marks a self-closing tag, unless it is part of an unquoted attribute value.
    is_self_closing = text.endswith("/") and not (
        raw_attributes and raw_attributes[-1][-1].endswith("/")
    )
    match_mask = sum(
        step.matches(name, attributes) << bit for bit, step in enumerate(steps)
    )
    return _Tag(
        name,
        text.startswith("/"),
        name not in VOID_TAGS and not is_self_closing,
        match_mask,
    )


def _decode_entities(text: str) -> str:
    return unescape(_NUMERIC_ENTITY_RE.sub(r"&#\1", text)) if "&" in text else text


def _find_matching_elements(
    tags: Iterable[_Tag | None], initial_mask: int
) -> list[_Element]:
    """Return elements that complete any step, in document order. Each enables the next step for its descendants."""
    matches = []
    ancestors = [_Element("", 0, initial_mask, 0)]
    open_counts = defaultdict(int)
    for position, tag in enumerate(tags, start=1):
        if tag is None:
            continue
        if not tag.is_end:
            completed = tag.steps & ancestors[-1].open_steps
            element = _Element(
                tag.name, completed, ancestors[-1].open_steps | completed << 1, position
            )
            if completed:
                matches.append(element)
            if tag.has_content:
                ancestors.append(element)
                open_counts[tag.name] += 1
            else:
                element.end = position
        elif open_counts[tag.name]:
            remaining = open_counts[tag.name] - 1
            while open_counts[tag.name] > remaining:
                element = ancestors.pop()
                element.end = position
                open_counts[element.name] -= 1
    return matches


def _extract_matching_texts(
    selectors: Sequence[list[_SelectorStep]], pages: Iterable[str]
) -> Iterator[list[list[str]]]:
    """Yield each page's matching element texts per selector. Parsed tags are cached because sites repeat them."""
    parse_tag_cached = lru_cache(4096)(
        partial(_parse_tag, [step for steps in selectors for step in steps])
    )
    offsets = list(accumulate(map(len, selectors), initial=0))
    initial_mask = sum(1 << start for start in offsets[:-1])
    final_masks = [1 << (end - 1) for end in offsets[1:]]
    for page in pages:
        tokens = _MARKUP_RE.split(page)
        segments, tags = tokens[::3], [
            text and parse_tag_cached(text) for text in tokens[2::3]
        ]
        elements = _find_matching_elements(tags, initial_mask)
        yield [
            [
                "".join(map(_decode_entities, segments[el.start : el.end]))
                for el in elements
                if el.completed & mask
            ]
            for mask in final_masks
        ]


def select_texts(
    pages_df: DataFrame, selectors: Mapping[str, str], html_col: str = "html"
) -> DataFrame:
    """Replace ``html_col`` with one array column of element texts per named selector.

    Texts are in document order, with entities decoded and whitespace preserved. Comments, scripts and styles
    are ignored, and an unclosed element ends with its parent. A null page yields empty arrays.
    """
    parsed_selectors = [_steps(selector) for selector in selectors.values()]

    @arrow_udf("array<array<string>>")
    def extract_texts(batch: pa.Array) -> pa.Array:
        texts = _extract_matching_texts(
            parsed_selectors, (page.as_py() or "" for page in batch)
        )
        return pa.array(list(texts), pa.list_(pa.list_(pa.string())))

    # Mark the UDF nondeterministic so Spark does not re-evaluate it in each downstream filter on its result.
    parsed_df = pages_df.withColumn(
        "_texts", extract_texts.asNondeterministic()(html_col)
    )
    passthrough_cols = [
        ident(column) for column in pages_df.columns if column != html_col
    ]
    return parsed_df.selectExpr(
        *passthrough_cols,
        *[f"_texts[{i}] AS {ident(name)}" for i, name in enumerate(selectors)],
    )


def explode_element_texts(
    pages_df: DataFrame, selectors: Sequence[str], html_col: str = "html"
) -> DataFrame:
    """Return one row per page, ``selector`` and matching element, with its ``position`` and ``element_text``."""
    named_selectors = {
        f"_match_{index}": selector for index, selector in enumerate(selectors)
    }
    passthrough_cols = [column for column in pages_df.columns if column != html_col]
    texts_by_selector = map_from_arrays(lit(list(selectors)), array(*named_selectors))
    return (
        select_texts(pages_df, named_selectors, html_col)
        .select(
            *passthrough_cols, explode(texts_by_selector).alias("selector", "texts")
        )
        .select(
            *passthrough_cols,
            "selector",
            posexplode("texts").alias("position", "element_text"),
        )
        .withColumn("position", col("position") + 1)
    )
