import pyarrow as pa
import pytest

from tallyworks.llm.arrays import flat_bytes
from tallyworks.llm.license_notices import NOTICES
from tallyworks.llm.licenses import TemplateIndex, bands_needed, scan_licenses
from tallyworks.llm.queries import license_findings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    preserves_extra_columns,
    generate_text,
    records,
    with_conflicting_columns,
    apply_random_edits,
)
from tests.support import read_pandas, to_pandas


def scan(texts, templates=NOTICES):
    return TemplateIndex(templates, 0.8, 0.9999).scan(
        *flat_bytes(pa.array(texts, pa.string()))
    )


def shingles(text):
    words = text.split()
    return set(zip(words, words[1:], words[2:]))


def test_detects_every_license_notice_at_any_offset():
    cases = [
        (name, notice, n)
        for name, notices in NOTICES.items()
        for notice in notices
        for n in (0, 1, 7, 127)
    ]
    actual = scan(
        [
            f"{generate_text(n, n)} {notice} {generate_text(9, n)}"
            for _, notice, n in cases
        ]
    )
    assert [
        [(match["license"], match["containment"]) for match in matches]
        for matches in actual
    ] == [[(name, 1.0)] for name, _, _ in cases]


def test_edited_copies_match_iff_containment_meets_threshold():
    template = generate_text(60, 1, "south")
    copies = [apply_random_edits(template, seed % 9, seed) for seed in range(300)]
    texts = [
        f"{generate_text(seed, seed)} {copy} {generate_text(50, -seed)}"
        for seed, copy in enumerate(copies)
    ]
    actual = scan(texts, {"X": [template]})
    scores = [
        len(shingles(copy) & shingles(template)) / len(shingles(template))
        for copy in copies
    ]
    assert 50 < sum(score >= 0.8 for score in scores) < 250
    for matches, score in zip(actual, scores):
        assert [match["containment"] for match in matches] == (
            [score] if score >= 0.8 else []
        )


def test_ignores_notice_split_across_distant_fragments_or_documents():
    assert scan(
        [
            "All rights",
            "reserved",
            f"Apache License, Version {generate_text(20, 1)} Version 2.0",
        ]
    ) == [[], [], []]


@pytest.mark.parametrize("similarity", [0.15, 0.5, 0.9])
def test_bands_needed_returns_minimum_for_target_recall(similarity):
    n_bands = bands_needed(similarity, 0.9999)
    assert (1 - similarity**2) ** n_bands <= 1e-4 < (1 - similarity**2) ** (n_bands - 1)


def test_matches_report_byte_offsets_regardless_of_case_and_punctuation(documents):
    text = (
        "Été. ALL\n rights—reserved! Shared as “CC BY-NC-SA 4.0”, all rights reserved"
    )
    (row,) = records(scan_licenses(documents([text])))
    assert row["licenses"] == ["All-Rights-Reserved", "CC-BY-NC-SA-4.0"]
    assert [
        text.encode()[match["start"] : match["end"]].decode()
        for match in row["matches"]
    ] == [
        "ALL\n rights—reserved",
        "CC BY-NC-SA 4.0",
        "all rights reserved",
    ]


def test_edge_case_rows_have_no_matches_and_long_text_is_fully_scanned(documents):
    docs = documents(
        [
            *EDGE_CASE_ROWS,
            (9, generate_text(400_000, 1) + " Released under the MIT License."),
        ]
    )
    result = scan_licenses(with_conflicting_columns(docs, "matches", "licenses")).drop(
        "text"
    )
    assert [row["licenses"] for row in records(result)] == [[]] * len(
        EDGE_CASE_ROWS
    ) + [["MIT"]]
    assert preserves_extra_columns(result)


def test_handles_empty_inputs_and_rejects_short_template(documents):
    assert scan_licenses(documents([])).isEmpty()
    assert scan([None, ""]) == [[], []] and scan(["the MIT License"], {}) == [[]]
    with pytest.raises(ValueError, match="fewer than 3 words"):
        scan([], {"X": ["two words"]})


def test_license_findings_query_matches_regex_search(spark, sample):
    findings = to_pandas(license_findings(spark, sample)).merge(
        read_pandas(sample, "documents")
    )
    for name, pattern in [
        ("MIT", r"the\W+MIT\W+License"),
        ("Apache-2.0", r"Apache\W+License\W+Version\W+2\W+0"),
    ]:
        expected = findings.text.str.contains(pattern, case=False)
        assert (
            expected.any()
            and (
                findings.licenses.map(lambda licenses: name in licenses) == expected
            ).all()
        )
