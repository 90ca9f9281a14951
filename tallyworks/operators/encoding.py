"""Label and one-hot encodings for categorical columns, fitted on one DataFrame and applicable to any other."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit, min_by, struct, when
from pyspark.sql.types import IntegralType

from tallyworks.errors import SizeLimitError
from tallyworks.functions.sqltext import ident, literal, lookup
from tallyworks.operators.joins import Lookup
from tallyworks.operators.ordering import with_row_index
from tallyworks.operators.reshape import melt_levels
from tallyworks.runtime import collect_bounded

# Up to this many levels, codes are inlined as literals. Above it, they come from a join, with the same result.
_MAX_INLINE_LEVELS = 2_000


@dataclass(frozen=True)
class Levels:
    """The distinct non-null values of a string or integer column, ascending. Builds SQL to encode that column."""

    column: str
    values: tuple[str | int, ...]
    counts: tuple[int, ...]
    n_null: int
    fill: str | int | None = None

    def with_mode_fill(self) -> Levels:
        """Return the levels with nulls imputed as the mode. Ties resolve to the smallest level."""
        if not self.values:
            return self
        mode_index = self.counts.index(max(self.counts))
        counts = tuple(
            n + self.n_null * (index == mode_index)
            for index, n in enumerate(self.counts)
        )
        return replace(self, counts=counts, n_null=0, fill=self.values[mode_index])

    def value(self) -> str:
        return (
            ident(self.column)
            if self.fill is None
            else f"coalesce({ident(self.column)}, {literal(self.fill)})"
        )

    def code(self) -> str:
        """Return SQL for the value's 0-based level index. Nulls and unseen levels map to null."""
        return lookup(
            {value: index for index, value in enumerate(self.values)},
            self.value(),
            "int",
        )

    def indicators(
        self, drop: str | int | None = None, drop_last: bool = False
    ) -> dict[str, str]:
        """Return SQL for a 0/1 ``<column>_<level>`` column per level, optionally omitting ``drop`` or the last."""
        levels = [
            value
            for value in (self.values[:-1] if drop_last else self.values)
            if value != drop
        ]
        return {
            f"{self.column}_{value}": f"double({self.value()} <=> {literal(value)})"
            for value in levels
        }


def level_counts(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Count the rows per ``feature`` and ``level`` as ``n``, including nulls."""
    return (
        melt_levels(df, columns).groupBy("feature", "level").agg(count("*").alias("n"))
    )


def _integer_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, IntegralType)
    ]


def fit_levels(
    df: DataFrame, columns: Sequence[str], limit: int | None = None
) -> dict[str, Levels]:
    """Collect the levels of all ``columns`` in one pass, for models with per-level parameters.

    Raises ``SizeLimitError`` if there are more than ``limit`` levels. Use ``LevelTable`` to keep them distributed.
    """
    if not columns:
        return {}
    counts_by_column: dict[str, dict] = {column: {} for column in columns}
    integer_columns, counts = _integer_columns(df), level_counts(df, columns)
    for column, level, n in (
        counts.collect() if limit is None else collect_bounded(counts, "levels", limit)
    ):
        counts_by_column[column][
            int(level) if level is not None and column in integer_columns else level
        ] = n
    fitted = {}
    for column, counts in counts_by_column.items():
        n_null = counts.pop(None, 0)
        values = tuple(sorted(counts))
        fitted[column] = Levels(
            column, values, tuple(counts[value] for value in values), n_null
        )
    return fitted


def one_hot(levels: Iterable[Levels], drop_last: bool = False) -> dict[str, str]:
    """Return the one-hot SQL expressions for several columns, keyed by output column name."""
    return {
        name: sql
        for column in levels
        for name, sql in column.indicators(drop_last=drop_last).items()
    }


def interactions(levels: Levels, suffix: str, numeric_expr: str) -> dict[str, str]:
    """Return SQL multiplying ``numeric_expr`` by each indicator but the last, named ``<column>_<level>_<suffix>``."""
    indicators = levels.indicators(drop_last=True)
    return {
        f"{indicator}_{suffix}": f"{sql} * {numeric_expr}"
        for indicator, sql in indicators.items()
    }


@dataclass(frozen=True)
class LevelTable:
    """Levels of any cardinality, as a table of ``column_name``, ``level`` (a string), row count ``n`` and ``code``.

    Only each column's cardinality and mode (the smallest level on ties) are collected to the driver.
    """

    codes: Lookup
    sizes: Mapping[str, int]
    modes: Mapping[str, str]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> LevelTable:
        """Assign 0-based codes to each column's distinct non-null values, in the sort order of its data type."""
        counts = level_counts(df, columns).toDF("column_name", "level", "n").dropna()
        numeric_level = when(
            col("column_name").isin(_integer_columns(df)),
            col("level").try_cast("bigint"),
        )
        return cls.of(
            with_row_index(counts, "code", [numeric_level, "level"], ["column_name"])
        )

    @classmethod
    def of(cls, codes_df: DataFrame) -> LevelTable:
        """Build a ``LevelTable`` from a DataFrame with the same schema as ``codes.table``."""
        codes = Lookup(codes_df, ["column_name", "level"], "n")
        mode = min_by("level", struct(-col("n"), "code"))
        stats = sorted(
            codes.table.groupBy("column_name").agg(count("*"), mode).collect()
        )
        return cls(
            codes,
            {name: size for name, size, _ in stats},
            {name: mode for name, _, mode in stats},
        )

    def indicator_rows(
        self,
        df: DataFrame,
        id_columns: Sequence[str],
        fill: bool = False,
        drop_last: bool = False,
    ) -> DataFrame:
        """One-hot encode in long format, with a ``column_name`` and ``feature`` row per active indicator.

        Unseen levels produce no row. Neither do nulls, unless ``fill`` imputes them with the mode.
        """
        values = {
            column: f"coalesce(string({ident(column)}), {literal(mode if fill else None)})"
            for column, mode in self.modes.items()
        }
        encoded_df = self.codes.attach(
            melt_levels(df, values or {"none": "NULL"}, id_columns, "column_name")
        )
        is_set = (
            f"code < {lookup(self.sizes, 'column_name', 'bigint')} - {int(drop_last)}"
        )
        return encoded_df.filter(is_set).selectExpr(
            *id_columns, "column_name", "column_name || '_' || level AS feature"
        )


def attach_by_level(
    df: DataFrame, table: Lookup, value_col: str, output_cols: Mapping[str, str]
) -> DataFrame:
    """Look up ``value_col`` by level in a table keyed like ``LevelTable``.

    ``output_cols`` maps each input column to the name of the column to add.
    """
    for column, output_col in output_cols.items():
        keyed_df = df.select(
            struct("*").alias("_row"), lit(column), col(ident(column)).cast("string")
        )
        joined_df = table.attach(keyed_df.toDF("_row", "column_name", "level"))
        df = joined_df.select("_row.*", col(value_col).alias(output_col))
    return df


def _with_codes(
    df: DataFrame, columns: Sequence[str], limit: int
) -> tuple[DataFrame, Mapping[str, int]]:
    names = {column: f"{column}_code" for column in columns}
    try:
        levels = fit_levels(df, columns, limit)
    except SizeLimitError:
        table = LevelTable.fit(df, columns)
        encoded_df = attach_by_level(df, table.codes, "code", names)
        return (
            encoded_df.withColumns(
                {name: col(ident(name)).cast("int") for name in names.values()}
            ),
            table.sizes,
        )
    encoded_df = df.withColumns(
        {name: expr(levels[column].code()) for column, name in names.items()}
    )
    return encoded_df, {
        column: len(column_levels.values) for column, column_levels in levels.items()
    }


def label_encode(
    df: DataFrame, columns: Sequence[str], limit: int = _MAX_INLINE_LEVELS
) -> DataFrame:
    """Add ``<column>_code``, the value's 0-based index among the column's sorted distinct values.

    Up to ``limit`` levels, this is a projection. Above that, levels are indexed and joined on the cluster.
    """
    return _with_codes(df, columns, limit)[0]


def scaled_codes(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, dict[str, str]]:
    """Return the label-encoded DataFrame and SQL that divides each code by its column's maximum code.

    Null codes and single-level columns scale to 0.
    """
    encoded_df, sizes = _with_codes(df, columns, _MAX_INLINE_LEVELS)
    max_code = {column: max(sizes.get(column, 0) - 1, 1) for column in columns}
    return encoded_df, {
        column: f"(coalesce({ident(f'{column}_code')}, 0) / {max_code[column]}D)"
        for column in columns
    }
