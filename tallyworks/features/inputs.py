"""Model input preprocessing: numeric scaling and one-hot encoding."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import posexplode_outer

from tallyworks.functions.sqltext import array_of, literal
from tallyworks.operators.encoding import Levels, LevelTable, fit_levels, one_hot
from tallyworks.operators.reshape import Expressions, melt
from tallyworks.operators.scaling import (
    NUMBER_SUMMARY_SCHEMA,
    NumberSummary,
    minmax_expressions,
    summarize_numbers,
)
from tallyworks.runtime import run_concurrently, small_frame
from tallyworks.sources.warehouse import Warehouse
from tallyworks.stats.moments import feature_array


@dataclass(frozen=True)
class ExpressionFeatures:
    """A feature set defined by named SQL expressions. Nulls are replaced with 0."""

    expressions: Expressions

    @property
    def names(self) -> list[str]:
        return list(self.expressions)

    def column(self) -> Column:
        return feature_array(
            {name: f"coalesce({sql}, 0)" for name, sql in self.expressions.items()}
        )


@dataclass(frozen=True)
class ModelInput:
    """Mean-imputed, min-max scaled numeric features and mode-imputed, one-hot encoded categorical features.

    Columns with no values in the training data are dropped.
    """

    numbers: Mapping[str, NumberSummary]
    levels: Mapping[str, Levels]

    @classmethod
    def fit(
        cls, df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]
    ) -> ModelInput:
        jobs = partial(summarize_numbers, df, numeric), partial(
            fit_levels, df, categorical
        )
        summaries, levels_by_column = run_concurrently(df.sparkSession, *jobs)
        return cls(
            {
                column: summary
                for column, summary in summaries.items()
                if summary.n_values
            },
            {
                column: levels.with_mode_fill()
                for column, levels in levels_by_column.items()
                if levels.values
            },
        )

    @property
    def expressions(self) -> dict[str, str]:
        return {**minmax_expressions(self.numbers), **one_hot(self.levels.values())}

    @property
    def names(self) -> list[str]:
        return list(self.expressions)

    def column(self) -> Column:
        return feature_array(self.expressions)


@dataclass(frozen=True)
class SparseInput:
    """``ModelInput`` features in long format. Category levels are stored in a table to support any cardinality."""

    numbers: Mapping[str, NumberSummary]
    levels: LevelTable

    @classmethod
    def fit(
        cls, df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]
    ) -> SparseInput:
        jobs = partial(summarize_numbers, df, numeric), partial(
            LevelTable.fit, df, categorical
        )
        summaries, levels = run_concurrently(df.sparkSession, *jobs)
        return cls(
            {
                column: summary
                for column, summary in summaries.items()
                if summary.n_values
            },
            levels,
        )

    @classmethod
    def load(cls, warehouse: Warehouse) -> SparseInput:
        summaries = {
            row.column: NumberSummary(*row)
            for row in warehouse.read("input_numbers").collect()
        }
        return cls(summaries, LevelTable.of(warehouse.read("input_levels")))

    def save(self, warehouse: Warehouse) -> None:
        """Write the fitted means, ranges and levels to ``input_numbers`` and ``input_levels`` for use by ``load``."""
        summary_df = small_frame(
            warehouse.spark, map(astuple, self.numbers.values()), NUMBER_SUMMARY_SCHEMA
        )
        warehouse.replace_all(
            {
                "input_numbers": summary_df.coalesce(1),
                "input_levels": self.levels.codes.table,
            }
        )

    def rows(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Unpivot to one (``feature``, ``value``) row per numeric feature and per active one-hot indicator."""
        indicators = self.levels.indicator_rows(df, keep_cols, fill=True).selectExpr(
            *keep_cols, "feature", "1D AS value"
        )
        return (
            indicators.union(melt(df, minmax_expressions(self.numbers), keep_cols))
            if self.numbers
            else indicators
        )


def explode_features(
    df: DataFrame, names: Sequence[str], keep_cols: Sequence[str]
) -> DataFrame:
    """Explode the ``features`` array into one (``feature``, ``value``) row per element."""
    exploded_df = df.select(
        *keep_cols, posexplode_outer("features").alias("place", "value")
    )
    return exploded_df.selectExpr(
        *keep_cols,
        f"{array_of(map(literal, names), 'string')}[place] AS feature",
        "value",
    )
