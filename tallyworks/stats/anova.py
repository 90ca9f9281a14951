"""ANOVA and related tests, computed from each group's count, mean and sum of squared deviations (``scatter``)."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr

from tallyworks.functions.distributions import SIGNIFICANCE, correlation_p_value, f_tail
from tallyworks.operators.joins import with_group_totals
from tallyworks.operators.profiling import describe_counts, number_counts
from tallyworks.operators.ranking import rank_by
from tallyworks.operators.reshape import (
    Expressions,
    as_expressions,
    complete,
    melt,
    melt_levels,
    expand_rows,
)
from tallyworks.runtime import small_frame

_PAIR_KEYS = ["numeric_column", "category_column"]
_PAIR_SCHEMA = "numeric_column string, category_column string"


def _group_moments() -> list[Column]:
    return [
        count("*").alias("n"),
        expr("if(min(value) = max(value), min(value), avg(value)) AS mean"),
        expr("if(min(value) = max(value), 0, var_pop(value) * count(*)) AS scatter"),
    ]


def _aggregate_cells(
    df: DataFrame,
    numeric_cols: Expressions | Sequence[str],
    category_cols: Expressions | Sequence[str],
    *by: str,
) -> DataFrame:
    aliases = {name: f"_{index}" for index, name in enumerate(numeric_cols)}
    wide_df = df.withColumns(
        {aliases[name]: expr(sql) for name, sql in as_expressions(numeric_cols).items()}
    )
    levels_df = melt_levels(
        wide_df, category_cols, [*aliases.values(), *by], "category_column"
    )
    long_df = melt(
        levels_df, aliases, ["category_column", "level", *by], "numeric_column"
    ).filter("value IS NOT NULL")
    return long_df.groupBy(*_PAIR_KEYS, "level", *by).agg(*_group_moments())


def _with_pooled_mean(cells_df: DataFrame, output_col: str, *by: str) -> DataFrame:
    return with_group_totals(
        cells_df, ([*_PAIR_KEYS, *by], {output_col: expr("sum(n * mean) / sum(n)")})
    )


def _with_f_test(df: DataFrame, dof: str, residual_dof: str) -> DataFrame:
    """Compute ``f_value`` and ``p_value`` from the ``effect`` and ``within`` sums of squares, which are dropped."""
    f_ratio = f"try_divide(try_divide(greatest(effect, 0), {dof}), try_divide(within, {residual_dof}))"
    result_df = df.withColumn("f_value", expr(f_ratio)).drop("effect", "within")
    return result_df.withColumn(
        "p_value", f_tail(col("f_value"), col(dof), col(residual_dof))
    )


def one_way_anova(
    df: DataFrame,
    numeric_cols: Expressions | Sequence[str],
    category_cols: Expressions | Sequence[str],
) -> DataFrame:
    """Test whether each numeric column's mean differs across the non-null levels of each categorical column."""
    cells_df = _with_pooled_mean(
        _aggregate_cells(df, numeric_cols, category_cols).filter("level IS NOT NULL"),
        "overall",
    )
    sums_df = cells_df.groupBy(*_PAIR_KEYS).agg(
        expr("int(count(*) - 1) AS df_between"),
        expr("sum(n) - count(*) AS df_within"),
        expr("sum(n * pow(mean - overall, 2)) AS effect"),
        F.sum("scatter").alias("within"),
    )
    all_pairs_df = complete(
        sums_df,
        _PAIR_SCHEMA,
        product(numeric_cols, category_cols),
        {"df_between": 0, "df_within": 0},
    )
    return _with_f_test(all_pairs_df, "df_between", "df_within")


def two_way_anova(
    df: DataFrame,
    numeric_cols: Expressions | Sequence[str],
    category_cols: Expressions | Sequence[str],
    label: str,
) -> DataFrame:
    """Run a Type II ANOVA of each numeric column on a 0/1 ``label``, each categorical column and their interaction.

    ``term`` is the label column's name, ``category`` or ``interaction``. Cells may be unbalanced or empty.
    A binary label needs no regression: its effect is the precision-weighted mean of the per-level differences
    between the two label means, and the interaction is the dispersion of those differences.
    """
    cells_df = _aggregate_cells(
        df.filter(col(label).isin(0, 1)).withColumn("_label", col(label)),
        numeric_cols,
        category_cols,
        "_label",
    )
    levels_df = (
        _with_pooled_mean(cells_df.filter("level IS NOT NULL"), "of_label", "_label")
        .groupBy(*_PAIR_KEYS, "level")
        .agg(
            expr("count(*) AS cells"),
            expr("sum(n) AS n"),
            expr("bit_or(shiftleft(1, _label)) AS labels"),
            expr("sum(scatter) AS scatter"),
            expr("sum(n * pow(mean - of_label, 2)) AS beyond_label"),
            expr("if(count(*) = 2, 1 / sum(1 / n), 0) AS weight"),
            expr("sum(if(_label = 1, mean, -mean)) AS gap"),
        )
    )
    sums_df = levels_df.groupBy(*_PAIR_KEYS).agg(
        expr("count(*) - bit_count(bit_or(labels)) AS spare_levels"),
        expr("count_if(cells = 2) AS crossed"),
        expr("sum(n) - sum(cells) AS df_residual"),
        expr("sum(scatter) AS within"),
        expr("sum(beyond_label) AS beyond_label"),
        expr(
            "coalesce(try_divide(pow(sum(weight * gap), 2), sum(weight)), 0) AS of_label"
        ),
        expr("sum(weight * gap * gap) AS of_gaps"),
    )
    terms = {
        label: ("least(crossed, 1)", "of_label"),
        "category": (
            "spare_levels + least(crossed, 1)",
            "beyond_label - (of_gaps - of_label)",
        ),
        "interaction": ("greatest(crossed - 1, 0)", "of_gaps - of_label"),
    }
    term_rows = [
        {
            "term": f"'{term}'",
            "df": f"int({dof})",
            "df_residual": "df_residual",
            "effect": effect,
        }
        for term, (dof, effect) in terms.items()
    ]
    expected_keys = product(numeric_cols, category_cols, terms)
    effects_df = expand_rows(sums_df, term_rows, [*_PAIR_KEYS, "within"])
    all_terms_df = complete(
        effects_df,
        f"{_PAIR_SCHEMA}, term string",
        expected_keys,
        {"df": 0, "df_residual": 0},
    )
    return _with_f_test(all_terms_df, "df", "df_residual")


def point_biserial(
    df: DataFrame,
    numeric_cols: Expressions | Sequence[str],
    category_cols: Expressions | Sequence[str],
) -> DataFrame:
    """Correlate each numeric column with each non-null level's indicator. Null levels are 0 in every indicator."""
    cells_df = _with_pooled_mean(
        _aggregate_cells(df, numeric_cols, category_cols), "overall"
    ).withColumn("gap", expr("mean - overall"))
    totals = {
        "n_all": F.sum("n"),
        "total": expr("sum(scatter + n * gap * gap)"),
        "varies": expr("max(scatter) > 0 OR min(mean) < max(mean)"),
    }
    r = "greatest(-1, least(1, gap * sqrt(n / (n_all - n) * n_all / total)))"
    return (
        with_group_totals(cells_df, (_PAIR_KEYS, totals))
        .filter("level IS NOT NULL")
        .selectExpr(
            "category_column",
            "level",
            "numeric_column",
            "n_all AS n",
            f"if(varies AND n < n_all AND n_all >= 3, {r}, NULL) AS r",
        )
        .withColumn("p_value", correlation_p_value(col("r"), col("n")))
    )


def significant_pairs(
    correlations_df: DataFrame, alpha: float = SIGNIFICANCE, min_r: float = 0.0
) -> DataFrame:
    """Aggregate ``point_biserial`` results to column pairs with a significant level, ranked by max absolute ``r``."""
    significant_df = correlations_df.filter(
        (col("p_value") <= alpha) & (F.abs("r") > min_r)
    )
    pairs_df = significant_df.groupBy("category_column", "numeric_column").agg(
        count("*").alias("n_levels"), F.max(F.abs("r")).alias("strongest_r")
    )
    return pairs_df.withColumn("rk", rank_by("strongest_r"))


def levene_pairs(df: DataFrame, columns: Expressions | Sequence[str]) -> DataFrame:
    """Test each column pair for equal variance with the median-based Levene test (Brown and Forsythe, 1974)."""
    medians_df = describe_counts(number_counts(df, columns), ["feature"]).select(
        "feature", "median"
    )
    joined_df = melt(df, columns).join(broadcast(medians_df), "feature")
    deviations_df = joined_df.selectExpr("feature", "abs(value - median) AS value")
    # Equal deviations from the median can differ by floating-point error, which must not count as variance.
    adjusted_scatter = expr("if(scatter > n * pow(mean * 1e-14, 2), scatter, 0)")
    stats_df = (
        deviations_df.dropna()
        .groupBy("feature")
        .agg(*_group_moments())
        .withColumn("scatter", adjusted_scatter)
    )
    stats_by_feature = {row.feature: row for row in stats_df.collect()}

    def compute_sums_of_squares(col_a: str, col_b: str) -> tuple:
        if col_a not in stats_by_feature or col_b not in stats_by_feature:
            return None, None, None
        a = stats_by_feature[col_a]
        b = stats_by_feature[col_b]
        return (
            a.n + b.n - 2,
            (a.mean - b.mean) ** 2 * a.n * b.n / (a.n + b.n),
            a.scatter + b.scatter,
        )

    rows = [
        (*pair, 1, *compute_sums_of_squares(*pair))
        for pair in combinations(sorted(columns), 2)
    ]
    schema = "column_a string, column_b string, df int, df_within bigint, effect double, within double"
    result_df = _with_f_test(
        small_frame(df.sparkSession, rows, schema), "df", "df_within"
    )
    return result_df.selectExpr(
        "column_a", "column_b", "f_value AS statistic", "p_value"
    )
