"""Versioned output tables with atomic commits.

Spark cannot overwrite a Parquet directory that it is reading, and an interrupted overwrite loses the
table. Each write therefore goes to a new directory and is then committed as the current version by a
small pointer file. Previous versions are immutable; removing them is left to a retention policy.
Each table supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from tallyworks.errors import require
from tallyworks.operators.dedup import keep_greatest
from tallyworks.operators.joins import join_null_safe, prefilter_by_keys
from tallyworks.operators.reshape import stack
from tallyworks.runtime import run_concurrently, new_scratch_path, small_frame
from tallyworks.sources.csv_files import read_csv, write_csv
from tallyworks.sources.filesystem import Location

Check = Callable[[DataFrame], None]
# Maps each partition of a table to its directory.
Folders = Mapping[str, str]

_PARTITION_COLUMN = "stored_part"


@dataclass(frozen=True)
class _TableVersion:
    """A table snapshot: base ``folders`` plus layers of ``changes`` that are upserted by ``keys`` on read."""

    format: str
    schema: str
    folders: Folders
    changes: Sequence[Folders] = ()
    keys: Sequence[str] = ()

    def of_parts(self, partitions: Collection[str]) -> _TableVersion:
        layers = (self.folders, *self.changes)
        folders, *changes = (
            {key: path for key, path in layer.items() if key in partitions}
            for layer in layers
        )
        return replace(
            self, folders=folders, changes=[layer for layer in changes if layer]
        )


class Warehouse:
    """Named tables stored under ``folder``, which defaults to a new directory in the cluster's shared scratch space."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            folder.rstrip("/") if folder else new_scratch_path(spark, "warehouse")
        )

    def exists(self, name: str) -> bool:
        return self._latest(name) > 0

    def paths(self, name: str) -> list[str]:
        """Return the current version's directories. After ``append_changes``, later ones take precedence per key."""
        version = self._current(name)
        return [
            path
            for layer in (version.folders, *version.changes)
            for path in self._paths(name, layer)
        ]

    def superseded_paths(self, name: str) -> list[str]:
        """Return directories unreferenced by the current version, for a retention job to remove between writes."""
        data_dir = f"{self.folder}/{name}/data"
        referenced = {
            path.removeprefix(f"{data_dir}/").partition("/")[0]
            for path in self.paths(name)
        }
        return [
            f"{data_dir}/{folder}"
            for folder in Location(self.spark, data_dir).names()
            if folder not in referenced
        ]

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to ``partitions``. Later writes do not affect the result."""
        version = self._current(name)
        return self._open(
            name, version if partitions is None else version.of_parts(partitions)
        )

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: Column | None = None,
        check: Check | None = None,
    ) -> DataFrame:
        """Atomically overwrite the table with ``df``, which may read from it, and return the stored data.

        ``partition_by`` splits the rows into partitions that can be read and overwritten individually.
        ``check`` validates the written rows before the commit; if it raises, the previous version stays current.
        """
        output_df = (
            df if partition_by is None else _rebalance_by_partition(df, partition_by)
        )
        return self._publish(
            name,
            _TableVersion(
                "parquet",
                _to_nullable_ddl(df),
                self._write(name, output_df, partition_by),
            ),
            check,
        )

    def replace_parts(
        self, name: str, df: DataFrame, partition_by: Column
    ) -> DataFrame:
        """Atomically overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        Does not shuffle, since rows read from the table are already grouped by partition.
        """
        version = self._current(name)
        new_layer = self._write(name, df, partition_by)
        unchanged = version.of_parts(
            set().union(version.folders, *version.changes) - new_layer.keys()
        )
        return self._publish(
            name, replace(unchanged, folders={**unchanged.folders, **new_layer})
        )

    def append_changes(
        self, name: str, df: DataFrame, keys: Sequence[str], partition_by: Column
    ) -> DataFrame:
        """Upsert ``df`` by ``keys`` and return the upserted rows as stored.

        Only these rows are written, as a change layer that is merged on read. Once newer layers total half the size
        of the preceding layer, they are compacted with it. This limits both layer count and write amplification.
        """
        version = self._current(name)
        new_layer = self._write(
            name, _rebalance_by_partition(df, partition_by), partition_by
        )
        layers = [version.folders, *version.changes, new_layer]
        self._publish(name, replace(version, changes=layers[1:], keys=list(keys)))

        sizes = [
            sum(Location(self.spark, path).size() for path in self._paths(name, layer))
            for layer in layers
        ]
        compact_from = next(
            (i for i, size in enumerate(sizes) if size <= 2 * sum(sizes[i + 1 :])), None
        )
        if compact_from == 0:
            self.compact(name, partition_by)
        elif compact_from is not None:
            merged_df = self._open(
                name,
                replace(version, folders={}, changes=layers[compact_from:], keys=keys),
            )
            changes = [
                *layers[1:compact_from],
                self._write(
                    name, _rebalance_by_partition(merged_df, partition_by), partition_by
                ),
            ]
            self._publish(name, replace(version, changes=changes, keys=list(keys)))
        return self._open(
            name, _TableVersion("parquet", _to_nullable_ddl(df), new_layer)
        )

    def compact(self, name: str, partition_by: Column) -> None:
        """Rewrite the partitions that have change layers so that each key is stored once."""
        if changed_partitions := set().union(*self._current(name).changes):
            self.replace_parts(name, self.read(name, changed_partitions), partition_by)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several independent tables concurrently."""
        writes = [partial(self.replace, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, *writes)))

    def export_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table like ``replace``, but store it as CSV files with a header."""
        folder = _new_data_path()
        write_csv(df, f"{self.folder}/{name}/{folder}")
        return self._publish(
            name, _TableVersion("csv", _to_nullable_ddl(df), {"": folder})
        )

    def _write(self, name: str, df: DataFrame, partition_by: Column | None) -> Folders:
        folder = _new_data_path()
        path = f"{self.folder}/{name}/{folder}"
        if partition_by is None:
            df.write.parquet(path)
            return {"": folder}
        df.withColumn(_PARTITION_COLUMN, partition_by).write.partitionBy(
            _PARTITION_COLUMN
        ).parquet(path)
        subdirs = [
            entry
            for entry in Location(self.spark, path).names()
            if entry.startswith(f"{_PARTITION_COLUMN}=")
        ]
        return {subdir.partition("=")[2]: f"{folder}/{subdir}" for subdir in subdirs}

    def _publish(
        self, name: str, version: _TableVersion, check: Check | None = None
    ) -> DataFrame:
        df = self._open(name, version)
        if check:
            check(df)
        self._pointer(name, self._latest(name) + 1).create_text(
            json.dumps(asdict(version), indent=1)
        )
        return df

    def _open(self, name: str, version: _TableVersion) -> DataFrame:
        def read_layer(layer: Folders) -> DataFrame:
            if not layer:
                return small_frame(self.spark, [], version.schema)
            if version.format == "csv":
                return read_csv(self.spark, self._paths(name, layer), version.schema)
            return self.spark.read.schema(version.schema).parquet(
                *self._paths(name, layer)
            )

        if not version.changes:
            return read_layer(version.folders)
        changes_df = stack(dict(enumerate(map(read_layer, version.changes))), "_layer")
        changed_keys_df = changes_df.select(*version.keys)
        candidates_df, unmatched_df = prefilter_by_keys(
            read_layer(version.folders), changed_keys_df, version.keys
        )
        unchanged_df = unmatched_df.union(
            join_null_safe(candidates_df, changed_keys_df, version.keys, "left_anti")
        )
        return unchanged_df.unionByName(
            keep_greatest(changes_df, version.keys, ["_layer"]).drop("_layer")
        )

    def _paths(self, name: str, layer: Folders) -> list[str]:
        return [f"{self.folder}/{name}/{folder}" for folder in layer.values()]

    def _latest(self, name: str) -> int:
        entries = Location(self.spark, f"{self.folder}/{name}/versions").names()
        return max(
            (
                int(entry.removesuffix(".json"))
                for entry in entries
                if entry.endswith(".json")
            ),
            default=0,
        )

    def _current(self, name: str) -> _TableVersion:
        version_number = self._latest(name)
        if not version_number:
            raise FileNotFoundError(
                f"no table {name!r} has been published in {self.folder}"
            )
        return _TableVersion(
            **json.loads(self._pointer(name, version_number).read_text())
        )

    def _pointer(self, name: str, version_number: int) -> Location:
        return Location(
            self.spark, f"{self.folder}/{name}/versions/{version_number:08d}.json"
        )


def make_unique_key_check(key: str) -> Check:
    """Return a check that the ``key`` column is unique and non-null."""

    def check(df: DataFrame) -> None:
        n_rows, n_keys = df.agg(count("*"), count_distinct(key)).first()
        require(
            n_rows == n_keys,
            f"{n_rows} rows have only {n_keys} distinct values of {key}",
        )

    return check


def _rebalance_by_partition(df: DataFrame, partition_by: Column) -> DataFrame:
    """Rebalance rows by partition value to avoid writing many small files. Spark splits oversized partitions."""
    return (
        df.withColumn(_PARTITION_COLUMN, partition_by)
        .hint("rebalance", _PARTITION_COLUMN)
        .drop(_PARTITION_COLUMN)
    )


def _to_nullable_ddl(df: DataFrame) -> str:
    return df.schema.toNullable().toDDL()


def _new_data_path() -> str:
    return f"data/{uuid.uuid4().hex}"
