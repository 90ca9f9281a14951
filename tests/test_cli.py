import pytest

from tallyworks.cli import main
from tallyworks.plans.videos.sql import TOP_CHANNEL
from tests.support import assert_matches_sql, rows


def test_query_command_writes_table_named_after_query(small_sample, warehouse, capsys):
    main(["query", "videos.reports.top_channel", small_sample, warehouse.folder])
    assert "n_videos" in capsys.readouterr().out
    assert_matches_sql(warehouse.read("top_channel"), TOP_CHANNEL, small_sample)


@pytest.mark.parametrize(
    ("command", "table"),
    [
        (["product-reviews"], "product_reviews"),
        (["elections"], "county_comparison"),
        (["follow", "ratings"], "business_ratings"),
    ],
)
def test_job_commands_write_output_tables(small_sample, warehouse, command, table):
    main([*command, small_sample, warehouse.folder])
    assert warehouse.read(table).count() > 0


def test_incremental_batch_is_upserted_into_lakehouse(tmp_path, warehouse):
    for batch_dir, views in (("first", 5), ("second", 8)):
        (tmp_path / batch_dir).mkdir()
        (tmp_path / batch_dir / "US_trending_data.csv").write_text(
            f"header\nv,t,,,c,8,2022-01-01,{views}\n"
        )
    (tmp_path / "first" / "US_category_id.json").write_text(
        '{"items": [{"id": 8, "snippet": {"title": "Sports"}}]}'
    )

    main(["lakehouse", str(tmp_path / "first"), warehouse.folder])
    main(["merge", str(tmp_path / "second"), warehouse.folder])
    assert rows(
        warehouse.read("trending_final").select("category_title", "view_count")
    ) == [("Sports", 8)]

    main(
        [
            "refresh",
            str(tmp_path / "second"),
            warehouse.folder,
            "--day",
            "2022-01-01",
            "--keyword",
            "t",
        ]
    )
    assert rows(
        warehouse.read("top_videos_by_country").select("video_id", "view_count")
    ) == [("v", 8)]
    assert rows(warehouse.read("keyword_videos_by_country")) == [("US", 1)]


def test_churn_score_command_uses_model_from_fit_command(small_sample, warehouse):
    for step in ("fit", "score"):
        main(["churn", step, small_sample, warehouse.folder])
    assert warehouse.read("churn_scores").filter("p_churn BETWEEN 0 AND 1").count() > 0
