"""Read landing zone files selected by file name pattern.

Files are stored either in a directory or in a table with one row per file, which avoids listing and
opening millions of small files. Jobs read both through the same four-method interface.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from threading import Lock
from typing import Protocol
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    from_csv,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    substr,
    url_decode,
)

from tallyworks.functions.sqltext import named
from tallyworks.functions.strings import before_first, file_name
from tallyworks.runtime import get_compute_partitions
from tallyworks.sources.csv_files import READ_OPTIONS
from tallyworks.sources.filesystem import Location

# A record ends at the first line feed outside a quoted field.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_CSV_RECORD_PATTERN = rf"({_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+)(?:\r?\n|\z)"

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LISTING_LOCK = Lock()


class Landing(Protocol):
    """Landing zone interface. Patterns are case-sensitive, match only the file name and use ``*`` as a wildcard."""

    def listing(self) -> DataFrame:
        """Return the ``file_path`` and ``size_bytes`` of every file."""

    def documents(self, pattern: str) -> DataFrame:
        """Return the ``file_path`` and full ``body`` of each matching file."""

    def csv_header(self, pattern: str) -> list[str]:
        """Return the column names shared by the matching CSV files, or an empty list if no files match."""

    def csv_records(self, pattern: str, columns: Sequence[str]) -> DataFrame:
        """Return the records after each matching file's first line, as string ``columns`` plus ``file_path``.

        Fields are mapped by position. Missing and empty fields are null; extra fields and empty lines are ignored.
        """


class TableLanding:
    """A landing zone backed by a table with ``file_path`` and ``body`` columns."""

    def __init__(self, files_df: DataFrame):
        self._files = files_df.select("file_path", "body")

    def listing(self) -> DataFrame:
        return self._files.select(
            "file_path", octet_length("body").cast("bigint").alias("size_bytes")
        )

    def documents(self, pattern: str) -> DataFrame:
        like_pattern = re.sub(r"[\\%_]", r"\\\g<0>", pattern).replace("*", "%")
        return self._files.filter(file_name("file_path").like(like_pattern))

    def csv_header(self, pattern: str) -> list[str]:
        return _read_first_header(
            self.documents(pattern).select(before_first("body", "\n").alias("value"))
        )

    def csv_records(self, pattern: str, columns: Sequence[str]) -> DataFrame:
        after_header = expr(r"substring(body, instr(body || '\n', '\n') + 1)")
        records_df = self.documents(pattern).select(
            "file_path",
            explode(
                regexp_extract_all(after_header, lit(_CSV_RECORD_PATTERN), 1)
            ).alias("record"),
        )
        # Use a generator so the fields are parsed once; a projection would be inlined into every filter.
        fields = inline(
            array(
                from_csv("record", _build_string_schema(len(columns)), {"escape": '"'})
            )
        )
        return (
            records_df.filter("record != ''")
            .select(fields, "file_path")
            .toDF(*columns, "file_path")
        )


class FolderLanding:
    """A landing zone backed by a directory, read recursively. Spark skips empty and hidden files."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        root = unquote(urlsplit(Location(spark, folder).uri()).path).rstrip("/")
        path = url_decode(
            expr("replace(parse_url(_metadata.file_path, 'PATH'), '+', '%2B')")
        )
        self._relative_path = substr(path, lit(len(root) + 2)).alias("file_path")

    @contextmanager
    def _reader(self, pattern: str) -> Iterator[DataFrameReader]:
        """Yield a reader, capping file listing parallelism at the core count inside the ``with`` block.

        By default Spark starts one task per subdirectory, whose result overhead far exceeds its few file names.
        """
        with _LISTING_LOCK:
            previous = self._spark.conf.get(_LISTING_PARALLELISM_KEY)
            was_set = self._spark.conf.get(_LISTING_PARALLELISM_KEY, None)
            self._spark.conf.set(
                _LISTING_PARALLELISM_KEY,
                min(int(previous), get_compute_partitions(self._spark)),
            )
            try:
                yield self._spark.read.options(
                    recursiveFileLookup=True, pathGlobFilter=pattern
                )
            finally:
                if was_set:
                    self._spark.conf.set(_LISTING_PARALLELISM_KEY, previous)
                else:
                    self._spark.conf.unset(_LISTING_PARALLELISM_KEY)

    def listing(self) -> DataFrame:
        with self._reader("*") as reader:
            files_df = reader.format("binaryFile").load(self._folder)
        return files_df.select(self._relative_path, col("length").alias("size_bytes"))

    def documents(self, pattern: str) -> DataFrame:
        return self._bodies(pattern, lit(True))

    def csv_header(self, pattern: str) -> list[str]:
        with self._reader(pattern) as reader:
            lines_df = reader.text(self._folder)
        return _read_first_header(lines_df.filter("_metadata.file_block_start = 0"))

    def csv_records(self, pattern: str, columns: Sequence[str]) -> DataFrame:
        irregular_paths = self._irregular_files(pattern)
        if not irregular_paths:
            return self._streamed_records(pattern, lit(True), columns)
        is_irregular = col("_metadata.file_path").isin(irregular_paths)
        fallback = TableLanding(self._bodies(pattern, is_irregular))
        return self._streamed_records(pattern, ~is_irregular, columns).union(
            fallback.csv_records("*", columns)
        )

    def _bodies(self, pattern: str, file_filter: Column) -> DataFrame:
        with self._reader(pattern) as reader:
            files_df = reader.text(self._folder, wholetext=True).filter(file_filter)
        return files_df.select(self._relative_path, col("value").alias("body"))

    def _irregular_files(self, pattern: str) -> list[str]:
        """Return the paths of the rare files that Spark's CSV reader would misparse, which must be read whole.

        The reader skips a blank first line when looking for the header, and its output does not distinguish a
        carriage return before a closing quote from one in a line ending.
        """
        with self._reader(pattern) as reader:
            lines_df = reader.text(self._folder, lineSep="\n")
        indexed_df = lines_df.select(
            "_metadata.*", "value", monotonically_increasing_id().alias("place")
        )
        first_line_blank = (
            r"min_by(value RLIKE r'\A\s*\z', if(file_block_start = 0, place, NULL))"
        )
        files_df = indexed_df.groupBy("file_path").agg(
            expr(rf"""{first_line_blank} OR any(contains(value, '\r"')) AS odd""")
        )
        return [row.file_path for row in files_df.filter("odd").collect()]

    def _streamed_records(
        self, pattern: str, file_filter: Column, columns: Sequence[str]
    ) -> DataFrame:
        # Splitting on LF supports files that mix LF and CRLF. It leaves a trailing CR on the last
        # field of a record, so read one extra column to identify which field is last.
        with self._reader(pattern) as reader:
            reader = reader.options(**READ_OPTIONS, lineSep="\n", columnPruning=False)
            raw_df = reader.csv(
                self._folder, _build_string_schema(len(columns) + 1)
            ).filter(file_filter)

        def clean_field_sql(index: int) -> str:
            field = raw_df.columns[index]
            trailing_fields = ", ".join(raw_df.columns[index + 1 :])
            has_line_ending = (
                rf"endswith({field}, '\r') AND coalesce({trailing_fields}) IS NULL"
            )
            return f"nullif(if({has_line_ending}, left({field}, length({field}) - 1), {field}), '')"

        records_df = raw_df.filter(
            rf"NOT (_0 <=> '\r' AND coalesce({', '.join(raw_df.columns[1:])}) IS NULL)"
        )
        return records_df.select(
            *[named(clean_field_sql(i), name) for i, name in enumerate(columns)],
            self._relative_path,
        )


def _build_string_schema(n_columns: int) -> str:
    return ", ".join(f"_{i} string" for i in range(n_columns))


def _read_first_header(lines_df: DataFrame) -> list[str]:
    header_row = lines_df.filter(~col("value").isin("", "\r")).select("value").first()
    return next(csv.reader([header_row.value])) if header_row else []
