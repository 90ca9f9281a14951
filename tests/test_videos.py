import datetime
import json
from pathlib import Path

import numpy as np
import pytest

from tallyworks.errors import DataCheckError
from tallyworks.plans.videos import analytics, curate, ingest, refresh, reports, sql
from tallyworks.plans.videos.lakehouse import build_lakehouse
from tallyworks.sources.landing import FolderLanding
from tallyworks.streaming.trending import trending_stream_curate
from tests.support import (
    assert_matches_sql,
    assert_same,
    get_executed_plan,
    read_pandas,
    rows,
    run_sql,
)

QUERIES = [
    ingest.landed_file_inventory,
    ingest.trending_csv_ingest,
    ingest.trending_rejected_records,
    ingest.category_json_flatten,
    ingest.category_title_audit,
    curate.trending_curate,
    curate.trending_duplicates,
    curate.trending_quality_audit,
    curate.trending_missing_channels,
    curate.trending_superseded_versions,
    curate.trending_upsert,
    trending_stream_curate,
    reports.top_videos_by_country,
    reports.keyword_videos_by_country,
    reports.monthly_top_video,
    reports.top_category_share,
    reports.top_channel,
    reports.category_ranking,
    reports.category_channel_ratio,
    reports.country_category_leaders,
]

DAY = datetime.date(2021, 10, 17)


def entry(video_id, views, **overrides):
    defaults = {
        "country": "US",
        "trending_date": DAY,
        "category_id": 8,
        "title": "t",
        "channel_title": "c",
        "likes": 1,
    }
    return {**defaults, "video_id": video_id, "view_count": views, **overrides}


# Synthetic test data: ties, duplicates, invalid IDs and deliberately malformed records and documents.
ENTRIES = [
    *[entry("a", 9)] * 3,
    entry("a", 9, likes=2),
    entry("a", None, title="BTS only on the loser"),
    entry("b", 5, category_id=3),
    entry("b", 4),
    *[entry(video_id, 2**33, title="xBTSx") for video_id in "cd"],
    *[entry(video_id, 9, channel_title=None, title="bts") for video_id in "ef"],
    *[
        entry("g", views, trending_date=None, comment_disabled=flag)
        for views in (1, 1)
        for flag in (True, False, None)
    ],
    entry("h", 0, country="FR", category_id=None),
    entry("h", 0, country="FR", category_id=10, trending_date=DAY.replace(day=3)),
    entry("i", None, country="FR", category_id=9),
    entry("j", 1, country="DE", likes=2**40),
    entry("#NAME?", 99),
    entry(None, 99, country="ZA"),
]
CHART_CSV = (
    "header\r\n"
    'a,"new, ""best""\ntitle",2021-10-01T05:00:00Z,,c,8,2021-10-17,10,NUL,"NULL",\\N,TRUE\r\n'
    "b,fewer views,,,c,3,2021-10-17,1\r\n\r\n"
    "g,undated,,,,+8,,7,1,1,1,false,extra\r\n"
    "new, kept ,0001-01-01,,,,1582-10-10\r\n"
    "#NAME?,t,,,,8,2022-01-05,1\r\n"
    "bad,t,03/01/22,,,8,2022-02-30,1,1,1,1,maybe\r\n"
    "bad,t,,,,2147483648,, 1\r\n"
)
CATEGORY_ITEMS = [
    {"id": "8", "snippet": {"title": "Sports"}},
    {"snippet": {"title": "Sports"}, "id": 8},
    {"id": "3", "snippet": {"title": "Music"}, "local": {"title": "Mús\tica "}},
    {"id": "tbd", "snippet": {"title": "No id"}},
    {"id": "70", "snippet": {"title": None}, "title": "Loose"},
    {"id": "71", "note": '{"title": "Text"}', "more": [{"title": "Deep"}]},
    "not an entry",
    None,
]
CATEGORY_DOCUMENTS = {
    "look_ups/US_category_id.json": json.dumps(
        {"retired": CATEGORY_ITEMS, "items": CATEGORY_ITEMS}, indent=1
    ),
    "look_ups/US_category_id.json.bak": json.dumps({"items": CATEGORY_ITEMS}),
    "FR_category_id.json": json.dumps({"items": CATEGORY_ITEMS})[:-1],
    "DE_category_id.json": json.dumps({"items": CATEGORY_ITEMS}) + " trailing text",
    "NZ_category_id.json": '{"items": []}',
}


@pytest.fixture(scope="module")
def awkward(tables):
    files = {
        "drop_zone/US_trending_data.csv": CHART_CSV,
        "FR_x_trending_data.csv": "",
        "US_trending_data.csv.tmp": CHART_CSV,
    }
    return tables(
        trending_videos=ENTRIES,
        landed_files=[
            {"file_path": path, "body": body} for path, body in files.items()
        ],
        category_files=[
            {"file_path": path, "body": body}
            for path, body in CATEGORY_DOCUMENTS.items()
        ],
    )


@pytest.mark.parametrize("data", ["sample", "awkward"])
@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_reference_sql(spark, request, query, data):
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(
        query(spark, data_dir), getattr(sql, query.__name__.upper()), data_dir
    )


def test_load_categories_extracts_only_titled_child_objects_from_valid_json(
    spark, awkward, warehouse
):
    categories_df = ingest.load_categories(
        ingest.get_category_landing(spark, awkward), warehouse
    )
    assert rows(categories_df) == [
        ("US", 3, "Music"),
        ("US", 3, "Mús\tica "),
        ("US", 8, "Sports"),
        ("US", 8, "Sports"),
    ]
    rejected_df = warehouse.read("rejected_documents").select("file_path")
    assert rows(rejected_df) == [("DE_category_id.json",), ("FR_category_id.json",)]


def test_rejected_records_are_quarantined_with_source_file_and_reason(
    spark, awkward, warehouse
):
    for _ in range(2):
        assert (
            ingest.load_entries(
                ingest.get_chart_landing(spark, awkward), warehouse
            ).count()
            == 5
        )
    first_row, second_row = rows(warehouse.read("rejected_records"))
    assert first_row[:2] == ("drop_zone/US_trending_data.csv", "category_id,view_count")
    assert second_row[1] == "published_at,trending_date,comment_disabled"
    assert json.loads(second_row[2])["trending_date"] == "2022-02-30"


def test_top_videos_includes_ties_at_rank_cutoff(spark, awkward):
    top_videos_df = reports.top_videos_by_country(spark, awkward).select(
        "video_id", "rk"
    )
    assert rows(top_videos_df) == [("a", 3), ("c", 1), ("d", 1), ("e", 3), ("f", 3)]


def test_upsert_matches_hand_computed_values(spark, awkward):
    merged_df = curate.trending_upsert(spark, awkward).where("country = 'US'")
    assert rows(
        merged_df.select("video_id", "title", "view_count", "merge_result")
    ) == [
        ("a", 'new, "best"\ntitle', 10, "updated"),
        ("b", "t", 5, "unchanged"),
        ("c", "xBTSx", 2**33, "unchanged"),
        ("d", "xBTSx", 2**33, "unchanged"),
        ("e", "bts", 9, "unchanged"),
        ("f", "bts", 9, "unchanged"),
        ("g", "undated", 7, "updated"),
        ("new", " kept ", None, "inserted"),
    ]


def test_top_category_share_matches_hand_computed_values(spark, awkward):
    shares_df = reports.top_category_share(spark, awkward)
    assert rows(
        shares_df.withColumn("percentage", shares_df.percentage.cast("string"))
    ) == [
        ("country", "DE", "8", 1, 1, "100.00"),
        ("country", "FR", "10", 1, 2, "50.00"),
        ("country", "FR", "9", 1, 2, "50.00"),
        ("country", "US", "Sports", 6, 7, "85.71"),
        ("overall", "US", "Sports", 6, 7, "85.71"),
    ]


def test_refresh_publishes_all_reports_from_merged_table_and_is_idempotent(
    spark, awkward, tables, warehouse
):
    first_run_df, second_run_df = (
        refresh.trending_reports_refresh(spark, awkward, warehouse.folder)
        for _ in range(2)
    )
    assert_same(first_run_df, second_run_df)
    assert warehouse.read("rejected_records").count() == 2
    assert rows(
        first_run_df.where(
            "report IN ('top_videos_by_country', 'keyword_videos_by_country')"
        )
    ) == [
        ("keyword_videos_by_country", "US", None, "BTS", 2, None),
        ("top_videos_by_country", "US", None, "a", 10, 3),
        ("top_videos_by_country", "US", None, "c", 2**33, 1),
        ("top_videos_by_country", "US", None, "d", 2**33, 1),
    ]

    entries = run_sql(sql.TRENDING_UPSERT, awkward).to_pylist()
    merged_dir = tables(
        trending_videos=entries, category_files=read_pandas(awkward, "category_files")
    )
    row_counts = rows(first_run_df.groupBy("report").count())
    assert len(row_counts) == 8
    for report, n_rows in row_counts:
        assert_matches_sql(
            warehouse.read(report), getattr(sql, report.upper()), merged_dir
        )
        assert warehouse.read(report).count() == n_rows


def test_final_table_can_be_rebuilt_from_itself(spark, awkward, warehouse):
    categories_df = ingest.read_categories(spark, awkward)
    original_df = curate.publish_final(
        curate.read_entries(spark, awkward), categories_df, warehouse
    )
    assert_same(
        curate.publish_final(original_df, categories_df, warehouse), original_df
    )


def test_reports_run_on_published_table(spark, awkward, warehouse):
    curate.trending_curate(spark, awkward, output=warehouse.folder)
    final_df = warehouse.read("trending_final")
    assert_matches_sql(
        analytics.get_monthly_top_videos(final_df), sql.MONTHLY_TOP_VIDEO, awkward
    )
    assert_matches_sql(
        analytics.compute_top_category_share(final_df), sql.TOP_CATEGORY_SHARE, awkward
    )
    assert (
        analytics.rank_categories(final_df, exclude=())
        .where("category_title = 'Music'")
        .count()
        == 1
    )


def test_category_join_fanout_aborts_publish(spark, awkward, warehouse, monkeypatch):
    monkeypatch.setattr(curate, "_titles", lambda categories_df: categories_df)
    with pytest.raises(DataCheckError):
        curate.publish_final(
            curate.read_entries(spark, awkward),
            ingest.read_categories(spark, awkward),
            warehouse,
        )
    assert not warehouse.exists("trending_final")


def test_builds_lakehouse_from_files_on_disk(spark, small_sample, tmp_path, warehouse):
    for table in ("landed_files", "category_files"):
        for file in read_pandas(small_sample, table).itertuples():
            path = Path(tmp_path, "landing", file.file_path)
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(file.body.encode())
    landing = FolderLanding(spark, str(tmp_path / "landing"))

    final_df = build_lakehouse(landing, landing, warehouse)
    assert_same(build_lakehouse(landing, landing, warehouse), final_df)
    assert_matches_sql(final_df.drop("id"), sql.TRENDING_STREAM_CURATE, small_sample)
    assert_matches_sql(
        warehouse.read("trending"), sql.TRENDING_CSV_INGEST, small_sample
    )
    assert_matches_sql(
        warehouse.read("category_audit"), sql.CATEGORY_TITLE_AUDIT, small_sample
    )
    audit_counts = (
        warehouse.read("entry_audit")
        .selectExpr("sum(n_final)", "sum(n_duplicate)", "sum(n_no_channel)")
        .first()
    )
    table_names = ("trending_final", "trending_duplicates", "missing_channels")
    assert list(audit_counts) == [warehouse.read(name).count() for name in table_names]
    assert (
        rows(
            curate.merge_landed_files(landing, warehouse.read("categories"), warehouse)
        )
        == []
    )


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_approx_distinct_counts_are_within_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    count_exprs = "count(*), count(DISTINCT video_id), count(DISTINCT channel_title)"
    exact_rows = rows(
        run_sql(
            f"SELECT country, category_title, {count_exprs} FROM ({sql.TRENDING_CURATE}) GROUP BY ALL",
            data_dir,
        )
    )
    for approx_row, exact_row in zip(
        rows(reports.category_reach_approx(spark, data_dir)), exact_rows, strict=True
    ):
        assert approx_row[:3] == exact_row[:3]
        for estimate, count in zip(approx_row[3:], exact_row[3:]):
            assert abs(estimate - count) <= max(0.05 * count, 3) and bool(
                estimate
            ) == bool(count)


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_approx_quartiles_are_within_rank_error_bound(spark, request, data):
    data_dir = request.getfixturevalue(data)
    entries = read_pandas(data_dir, "trending_videos")
    actual = rows(reports.trending_quartiles_approx(spark, data_dir))
    assert (
        len(actual)
        == entries.groupby("country")[list(reports.METRIC_COLUMNS)]
        .count()
        .gt(0)
        .sum()
        .sum()
    )
    for country, metric, n, min_value, *quartiles, max_value in actual:
        values = np.sort(entries.loc[entries.country == country, metric].dropna())
        assert (n, min_value, max_value) == (len(values), values[0], values[-1])
        for fraction, quartile in zip((0.25, 0.5, 0.75), quartiles):
            assert (
                np.abs(np.flatnonzero(values == quartile) + 1 - fraction * n).min()
                <= 0.001 * n + 1
            )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample):
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    assert "EqualTo(trending_date,2021-10-17)" in get_executed_plan(
        reports.top_videos_by_country(spark, sample)
    )
    assert "channel_title" not in get_executed_plan(
        reports.keyword_videos_by_country(spark, sample)
    )
