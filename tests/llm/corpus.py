"""Synthetic text generators and edge-case rows that every operator must handle."""

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "north": ["sk", "ral", "vin", "thor", "gr", "und", "ek"],
    "south": ["ma", "lo", "pi", "ña", "ci", "ao", "bé"],
    "east": ["жу", "ра", "ко", "ши", "ёл"],
}

# Names of the intermediate columns that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "row row_key rest number block content head tie place run edge group size point node words identity draw first "
    "source_key found document rank n_rows _place _slice"
).split()


def generate_text(n_words: int, seed: int, lang: str = "north") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, "", "north", "web", 0),
    (3, " \t\n", "north", None, 3),
    (4, generate_text(30, 1), None, "web", 1),
    (4, generate_text(30, 1), None, "web", 1),
    (4, generate_text(30, 2), "north", "books", None),
    (None, generate_text(30, 1), "north", "web", 2),
    (None, generate_text(30, 3), "north", "web", 2),
    (None, None, None, None, None),
    (-(2**63), generate_text(30, 2).upper() + " É 😀\x00", "north", "books", -5),
    (
        2**63 - 1,
        generate_text(40_000, 4) + generate_text(30, 2),
        "north",
        "books",
        2**62,
    ),
]


def with_conflicting_columns(docs: DataFrame, *output_columns: str) -> DataFrame:
    """Add string columns that collide with internal names and ``output_columns``, plus one whose name needs quoting."""
    return docs.select(
        "*",
        *[
            lit("theirs").alias(name)
            for name in (*INTERNAL_COLUMN_NAMES, *output_columns, "a.b `c`")
        ],
    )


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def preserves_extra_columns(df: DataFrame) -> bool:
    return all(
        row[name] == "theirs"
        for row in records(df)
        for name in (*INTERNAL_COLUMN_NAMES, "a.b `c`")
    )
