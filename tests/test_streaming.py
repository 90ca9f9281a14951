import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyworks.operators.merge import KeyedTable
from tallyworks.plans.reviews.sql import BUSINESS_RATING_STREAM
from tallyworks.plans.videos.ingest import read_categories
from tallyworks.plans.videos.sql import TRENDING_STREAM_CURATE
from tallyworks.sources.tables import stream_table
from tallyworks.streaming import ratings, trending
from tests.support import assert_matches_sql

EXPECTED_SQL = {
    "landed_files": TRENDING_STREAM_CURATE,
    "business_reviews": BUSINESS_RATING_STREAM,
}


@pytest.fixture(params=EXPECTED_SQL)
def table(request, tmp_path):
    (tmp_path / f"{request.param}.parquet").mkdir()
    return request.param


@pytest.fixture
def follow(spark, table, sample, tmp_path, warehouse):
    def process_available_data():
        if table == "business_reviews":
            return ratings.merge_review_stream(
                stream_table(spark, str(tmp_path), table, ratings.REVIEW_SCHEMA, 1),
                warehouse,
            )
        file_stream = stream_table(
            spark, str(tmp_path), table, trending.LANDED_FILES_SCHEMA, 1
        )
        return trending.merge_landed_file_stream(
            file_stream, read_categories(spark, sample), warehouse
        ).drop("id")

    return process_available_data


def test_stream_handles_late_data_duplicates_and_crash_recovery(
    table, follow, sample, tmp_path, monkeypatch
):
    source_table = pq.read_table(f"{sample}/{table}.parquet")
    chunk_size = source_table.num_rows // 3

    def write_batch(name, offset, length):
        pq.write_table(
            source_table.slice(offset, length),
            tmp_path / f"{table}.parquet" / f"{name}.parquet",
        )

    def merge_then_crash(self, updates_df, original_merge=KeyedTable.merge):
        original_merge(self, updates_df)
        raise RuntimeError("stopped before the progress was saved")

    assert follow().count() == 0
    write_batch("latest", 2 * chunk_size, None)
    follow()

    write_batch("earliest", 0, chunk_size)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "merge", merge_then_crash)
        follow()

    write_batch("overlapping", chunk_size // 2, 2 * chunk_size)
    assert_matches_sql(follow(), EXPECTED_SQL[table], sample)
