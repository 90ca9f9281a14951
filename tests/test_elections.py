from collections import Counter

import pytest

from tallyworks.plans.elections import compare, results, sql
from tallyworks.sources.tables import read_table
from tests.markup import find, parse, texts
from tests.support import assert_matches_sql, assert_same, read_pandas, rows, run_sql


def make_vote_table(county_names, *vote_columns, n_candidates=None):
    labels = (
        "<span class=jsx-4189516194>x</span>" * 2 * (n_candidates or len(vote_columns))
    )
    counties = "".join(
        f"<div class=publico-txt>{name}<span>100% in</span></div>"
        for name in county_names
    )
    cells = "".join(
        f"<div class=jsx-3437879980>{cell}</div>"
        for column in vote_columns
        for cell in ("header", *column)
    )
    return f"{labels}<div class=jsx-1505179373>{counties}</div>{cells}"


def page(url, state, *tables):
    unrelated_table = make_vote_table(["Outside"], ["1"])
    return {
        "url": url,
        "state_name": state,
        "html": f"{unrelated_table}<div class=jsx-1858457747>{''.join(tables)}</div>",
    }


# Synthetic test data: re-fetched pages, truncated tables, dashes as vote counts and duplicate FIPS codes.
PAGES = [
    page("g", "georgia", make_vote_table(["DeKalb"], ["1"], ["1"])),
    page(
        "g",
        "georgia",
        make_vote_table(
            ["DeKalb", "Twice", "Twice"], ["1,000", " 2\n", "3"], ["4", "5", "&mdash;"]
        ),
    ),
    page(
        "m",
        "michigan",
        make_vote_table(
            ["St. Clair", "New"], ["1", "2"], ["3", "4"], ["5", "6"], ["7"]
        ),
    ),
    page("w", "wisconsin", make_vote_table(["Alone"], ["8"])),
    page(
        "me",
        "maine",
        make_vote_table(["York"], ["1"], ["2"], ["3"]),
        make_vote_table(["D1", "D2"], *[["9", "9"]] * 3),
    ),
    page("ne", "nebraska", make_vote_table(["D1"], ["1"], ["2"])),
    {
        "url": "https://results.example/2020-elections/new-mexico-president-results?sheet=1",
        "state_name": "new mexico",
    },
]
PRIOR_RESULTS = [
    (" 013 ", 10, 6, 4),
    ("14", 0, 0, 0),
    ("14", 9, None, 2),
    ("15", 7, 3, 4),
    ("x15", 1, 1, 1),
    (None, 1, 1, 1),
]
COUNTY_CODES = [
    ("13", "georgia,de kalb"),
    ("14", "georgia,twice"),
    ("15", "michigan,st clair"),
    ("15", "michigan,st clair:main"),
]


@pytest.fixture(scope="module")
def awkward(tables):
    counties = [
        ("georgia", "twice"),
        ("georgia", "twice"),
        ("michigan", "st clair"),
        ("new mexico", "far"),
    ]
    return tables(
        result_pages=[{"page_id": i, **record} for i, record in enumerate(PAGES)],
        prior_results=[
            dict(zip(("fips_code", "total_2016", "dem_2016", "gop_2016"), row))
            for row in PRIOR_RESULTS
        ],
        county_codes=[{"fips": code, "polyname": name} for code, name in COUNTY_CODES],
        county_vertices=[
            {
                "polygon_id": 1,
                "vertex_order": i,
                "lon": 0.5,
                "lat": 1.5,
                "state_name": state,
                "county_name": county,
            }
            for i, (state, county) in enumerate(counties, start=1)
        ],
    )


@pytest.fixture(params=["sample", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def total(counts):
    return None if None in counts else sum(counts)


def compute_expected_votes(folder):
    expected = []
    latest_pages = (
        read_pandas(folder, "result_pages")
        .sort_values("page_id")
        .drop_duplicates("url", keep="last")
    )
    for page_row in latest_pages.itertuples():
        table = find([parse(page_row.html)], "div", "jsx-1858457747")
        n_districts = {"maine": 2, "nebraska": 3}.get(page_row.state_name)
        names = texts(find(find(table, None, "jsx-1505179373"), "div", "publico-txt"))[
            : n_districts and -n_districts
        ]
        cells = [
            text.replace(",", "").strip()
            for text in texts(find(table, "div", "jsx-3437879980"))
        ]
        n_candidates = len(find(table, "span", "jsx-4189516194")) // (
            4 if n_districts else 2
        )
        for position, name in enumerate(names, start=1):
            counts = [
                int(cell) if cell.isdigit() else None
                for cell in cells[position :: len(names) + 1]
            ] + [None] * 9
            key = f"{page_row.state_name},{name.replace('100% in', '', 1).lower()}"
            expected.append(
                (
                    page_row.page_id,
                    position,
                    key,
                    *counts[:2],
                    total(counts[2:n_candidates]),
                )
            )
    return expected


def build_expected_join_inputs(folder):
    join_condition = "regexp_full_match(trim(fips_code), '[0-9]+') AND ltrim(trim(fips_code), '0') = ltrim(fips, '0')"
    prior_query = f"SELECT polyname, total_2016, dem_2016, gop_2016 FROM prior_results JOIN county_codes ON {join_condition}"
    corrections = compare.COUNTY_NAME_CORRECTIONS
    current = [
        (corrections.get(key, key), total(votes), *votes[:2])
        for _, _, key, *votes in compute_expected_votes(folder)
    ]
    join_inputs = rows(run_sql(prior_query, folder)), current
    return [
        [row for row in side if row[0].split(",")[0] in compare.FLIPPED_STATES]
        for side in join_inputs
    ]


def compared(folder):
    prior, current = build_expected_join_inputs(folder)
    return [
        (*prior_row, *current_row[1:])
        for prior_row in prior
        for current_row in current
        if prior_row[0] == current_row[0]
    ]


def test_state_page_urls_match_sql(spark, folder):
    assert_matches_sql(
        results.state_page_urls(spark, folder), sql.STATE_PAGE_URLS, folder
    )


def test_unnamed_codes_match_sql(spark, folder):
    assert_matches_sql(
        compare.election_unnamed_codes(spark, folder),
        sql.ELECTION_UNNAMED_CODES,
        folder,
    )


def test_exported_results(spark, folder):
    expected = [
        (index, *row)
        for index, row in enumerate(compute_expected_votes(folder), start=1)
    ]
    assert_same(results.election_results_export(spark, folder), expected)


def test_parse_county_votes_handles_missing_columns_dashes_and_districts(
    spark, awkward
):
    assert rows(
        results.parse_county_votes(results.read_result_pages(spark, awkward)).drop(
            "page_id", "position"
        )
    ) == [
        ("georgia,dekalb", 1000, 4, 0),
        ("georgia,twice", 2, 5, 0),
        ("georgia,twice", 3, None, 0),
        ("maine,york", 1, 2, 3),
        ("michigan,new", 2, 4, None),
        ("michigan,st. clair", 1, 3, 12),
        ("wisconsin,alone", 8, None, 0),
    ]


def test_county_comparison(spark, folder):
    assert_same(compare.election_county_compare(spark, folder), compared(folder))


def test_states_and_name_corrections_are_configurable(spark, awkward, warehouse):
    inputs = [
        read_table(spark, awkward, name)
        for name in ("result_pages", "prior_results", "county_codes")
    ]
    result = compare.compare_elections(
        *inputs, warehouse, ["michigan"], {"michigan,new": "michigan,st clair:main"}
    )
    assert rows(result) == [("michigan,st clair:main", 7, 3, 4, None, 2, 4)]
    unmatched = rows(warehouse.read("unmatched_counties"))
    assert unmatched == [
        ("michigan,st clair", 2016, 1),
        ("michigan,st. clair", 2020, 1),
    ]


def test_unmatched_counties(spark, folder):
    prior, current = (
        Counter(row[0] for row in side) for side in build_expected_join_inputs(folder)
    )
    unmatched_keys = prior.keys() ^ current.keys()
    expected = [
        (key, 2016 if key in prior else 2020, prior[key] + current[key])
        for key in unmatched_keys
    ]
    assert_same(compare.election_unmatched_counties(spark, folder), expected)


def test_state_totals(spark, folder):
    joined_rows, expected = compared(folder), []
    for state in {row[0].split(",")[0] for row in joined_rows}:
        for party, year, col_index in [
            ("dem", 2016, 2),
            ("gop", 2016, 3),
            ("dem", 2020, 5),
            ("gop", 2020, 6),
        ]:
            votes = [
                row[col_index]
                for row in joined_rows
                if row[0].startswith(f"{state},") and row[col_index] is not None
            ]
            expected.append((state.title(), party, year, sum(votes) if votes else None))
    assert_same(compare.election_state_totals(spark, folder), expected)


def test_margin_map(spark, folder):
    def compute_margin(total_votes, dem, gop):
        return (
            None if not total_votes or None in (dem, gop) else (dem - gop) / total_votes
        )

    vertices = rows(
        run_sql(
            "SELECT state_name || ',' || county_name, * FROM county_vertices", folder
        )
    )
    expected = [
        (key, year, *vertex[1:5], compute_margin(*counts))
        for key, *votes in compared(folder)
        for vertex in vertices
        if vertex[0] == key
        for year, counts in ((2016, votes[:3]), (2020, votes[3:]))
    ]
    assert_same(compare.election_margin_map(spark, folder), expected)


def test_join_spreads_skewed_county_code_across_partitions(
    spark, frame, many_partitions
):
    prior_df = spark.range(3000).selectExpr(
        "'013' AS fips_code", "id AS total_2016", "1L AS dem_2016", "2L AS gop_2016"
    )
    votes_df = frame(
        [],
        "state_county string, first_votes bigint, second_votes bigint, other_votes bigint",
    )
    codes_df = frame(COUNTY_CODES, "fips string, polyname string")
    joined_df = compare.align_elections(
        prior_df, codes_df, votes_df, hot_rows=100
    ).prior
    partition_sizes = [
        n
        for _, n in rows(
            joined_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
    ]
    assert sum(partition_sizes) == 3000 and max(partition_sizes) < 1000
