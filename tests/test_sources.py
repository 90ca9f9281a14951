import csv
import io
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tallyworks.errors import DataCheckError
from tallyworks.sources.landing import FolderLanding, TableLanding
from tallyworks.sources.warehouse import make_unique_key_check
from tests.support import assert_same, measured, rows

# Synthetic test data: files covering CSV parsing edge cases.
FILES = {
    "in box+1/50%/a_x.csv": (
        'h1,h2,h3\r\n1,"two\r\nlines","say ""hi"""\r\n\r\n#2, pad ,\n\nshort\r\n4,b\\,c,extra\n,\n5,"",end'
    ),
    "b_x.csv": "h1,h2,h3",
    "c_x.csv": "",
    "d_X.CSV": "h1\nwrong case\n",
    "e_x.csv.tmp": "h1\nunfinished\n",
    "f-x.csv": "h1\nno underscore\n",
}


@pytest.fixture(params=["table", "folder"])
def land(request, spark, frame, tmp_path):
    def make_landing(files):
        if request.param == "table":
            return TableLanding(frame(files.items(), "file_path string, body string"))
        root = tmp_path / "landing zone"
        for path, body in files.items():
            (root / path).parent.mkdir(parents=True, exist_ok=True)
            (root / path).write_bytes(body.encode())
        return FolderLanding(spark, str(root))

    return make_landing


def test_csv_records_are_read_by_position(land):
    records = [
        ("1", "two\r\nlines", 'say "hi"'),
        ("#2", " pad ", None),
        ("short", None, None),
        ("4", "b\\", "c"),
        (None, None, None),
        ("5", None, "end"),
    ]
    actual_df = land(FILES).csv_records("*_x.csv", ["a", "b", "c"])
    assert_same(actual_df, [(*record, "in box+1/50%/a_x.csv") for record in records])
    assert actual_df.count() == len(records)


def test_random_fields_round_trip_through_csv_landing(land):
    rng = random.Random(6)
    records = [
        ["".join(rng.choices('ab ,"\\\n\r\t#é😀', k=rng.randrange(6))) for _ in "abc"]
        for _ in range(600)
    ]
    buffer = io.StringIO("a,b,c\n", newline="")
    buffer.seek(0, io.SEEK_END)
    for record in records:
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(
            buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
        ).writerow([*record, "end"])
    actual_df = (
        land({"x.csv": buffer.getvalue()})
        .csv_records("*.csv", ["a", "b", "c", "d"])
        .drop("file_path")
    )
    assert_same(
        actual_df, [(*[field or None for field in record], "end") for record in records]
    )


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_empty_first_line_is_header_and_quoted_last_field_preserves_carriage_return(
    land, ending
):
    files = {
        "empty.csv": ending.join(["", "1,a", "2,b"]),
        "named.csv": ending.join(["x,y", '3,"c\r"', "4,d", ""]),
    }
    assert rows(land(files).csv_records("*.csv", ["x", "y"])) == [
        ("1", "a", "empty.csv"),
        ("2", "b", "empty.csv"),
        ("3", "c\r", "named.csv"),
        ("4", "d", "named.csv"),
    ]


def test_long_field_is_not_truncated(land):
    text = 'a "long", text\n' * 50_000
    body = 'h\n"' + text.replace('"', '""') + '",end'
    assert rows(land({"x.csv": body}).csv_records("*.csv", ["a", "b"])) == [
        (text, "end", "x.csv")
    ]


def test_listing_documents_and_header(land):
    landing = land(FILES)
    assert_same(
        landing.listing().filter("size_bytes > 0"),
        [(path, len(body)) for path, body in FILES.items() if body],
    )
    assert_same(landing.documents("*.tmp"), [("e_x.csv.tmp", FILES["e_x.csv.tmp"])])
    assert landing.csv_header("*_x.csv") == ["h1", "h2", "h3"]
    assert landing.csv_header("*.none") == []
    assert landing.csv_records("*.none", ["a"]).count() == 0


def test_csv_export_round_trips(frame, warehouse):
    texts = [
        None,
        "",
        " padded ",
        'a "quote", a comma',
        "two\nlines",
        "\r\n",
        "ends\r",
        "back\\",
        "#hash",
        "😀",
    ]
    exported_df = warehouse.export_csv(
        "texts", frame(enumerate(texts), "i int, text string").repartition(2)
    )
    assert rows(exported_df) == list(enumerate(texts))

    stdlib_records = []
    for path in Path(warehouse.paths("texts")[0]).glob("*.csv"):
        with path.open(newline="") as file:
            stdlib_records += [
                (int(record["i"]), record["text"]) for record in csv.DictReader(file)
            ]
    assert sorted(stdlib_records) == [(i, text or "") for i, text in enumerate(texts)]


def test_table_can_be_overwritten_from_itself(spark, warehouse):
    original_df = warehouse.replace("t", spark.range(3))
    warehouse.replace("t", warehouse.read("t").selectExpr("id * 2 AS id"))
    assert rows(warehouse.read("t")) == [(0,), (2,), (4,)]
    assert rows(original_df) == [(0,), (1,), (2,)]


def test_failed_write_or_validation_preserves_existing_table(spark, warehouse):
    warehouse.replace("t", spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        warehouse.replace(
            "t",
            spark.range(100).selectExpr(
                "if(id = 99, raise_error('stopped'), id) AS id"
            ),
        )
    with pytest.raises(DataCheckError):
        warehouse.replace(
            "t",
            spark.range(4).selectExpr("id % 2 AS id"),
            check=make_unique_key_check("id"),
        )
    assert rows(warehouse.read("t")) == [(0,), (1,)]


def test_partition_overwrite_preserves_other_partitions(frame, warehouse):
    schema = "month string, n int"
    warehouse.replace("t", frame([("a", 1), ("b", 2), ("b", 3)], schema), col("month"))
    original_paths = set(warehouse.paths("t"))
    warehouse.replace_parts("t", frame([("b", 4), ("c", 5)], schema), col("month"))
    assert rows(warehouse.read("t")) == [("a", 1), ("b", 4), ("c", 5)]
    assert rows(warehouse.read("t", ["c", "unknown"])) == [("c", 5)]
    assert len(original_paths & set(warehouse.paths("t"))) == 1

    assert warehouse.superseded_paths("t") == []
    warehouse.replace_parts("t", frame([("a", 6)], schema), col("month"))
    assert warehouse.superseded_paths("t") == [original_paths.pop().rpartition("/")[0]]


def test_empty_and_missing_tables(frame, warehouse):
    empty_df = frame([], "month string")
    assert warehouse.replace("parted", empty_df, col("month")).count() == 0
    assert warehouse.export_csv("exported", empty_df).count() == 0
    with pytest.raises(FileNotFoundError):
        warehouse.read("missing")


def test_file_listing_does_not_launch_task_per_subdirectory(spark, tmp_path):
    n_subdirs = 40 * spark.sparkContext.defaultParallelism
    for i in range(n_subdirs):
        (tmp_path / f"batch_{i}").mkdir()
        (tmp_path / f"batch_{i}" / "a.csv").write_text(f"h1\n{i}\n")
    conf_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    original_parallelism = spark.conf.get(conf_key)
    with measured(spark) as metrics:
        records_df = FolderLanding(spark, str(tmp_path)).csv_records("*.csv", ["n"])
    assert 0 < metrics["tasks"] < n_subdirs / 2
    assert rows(records_df.selectExpr("int(n)")) == [(i,) for i in range(n_subdirs)]
    assert spark.conf.get(conf_key) == original_parallelism
