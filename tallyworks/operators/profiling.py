"""Descriptive statistics and aggregates for histograms and bar, violin and trend charts."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    lit,
    regr_intercept,
    regr_r2,
    regr_slope,
    sequence,
    sqrt,
    stddev_samp,
    when,
    xxhash64,
)

from tallyworks.functions.parsing import finite_or_null
from tallyworks.functions.sqltext import ident, literal
from tallyworks.operators.encoding import level_counts
from tallyworks.operators.joins import Lookup
from tallyworks.operators.ordering import running_totals
from tallyworks.operators.reshape import (
    Expressions,
    complete,
    melt,
    melt_levels,
    expand_rows,
)
from tallyworks.operators.scaling import summarize_numbers
from tallyworks.runtime import materialize, get_compute_partitions, small_frame

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Standard normal critical value for a 95% confidence interval.
Z_95 = 1.96


def approximate_distinct(column: str, precision: int = 14) -> Column:
    """Estimate the distinct non-null count with HyperLogLog; the standard error is 0.8% at precision 14."""
    hashed = when(
        isnotnull(column), xxhash64(column)
    )  # Hash first, since the sketch ignores empty strings.
    return hll_sketch_estimate(hll_sketch_agg(hashed, precision))


def approximate_quartiles(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), accuracy: int = 2000
) -> DataFrame:
    """Return the count, range and quartiles of each non-empty ``feature``, with rank error up to ``n / accuracy``."""
    profiles = [
        expr(
            f"struct({literal(column)} AS feature, count({quoted}) AS n, min({quoted}) AS min_value,"
            f" percentile_approx({quoted}, array(0.25, 0.5, 0.75), {accuracy}) AS q, max({quoted}) AS max_value)"
        )
        for column, quoted in zip(columns, map(ident, columns))
    ]
    return (
        df.groupBy(*by)
        .agg(array(*profiles).alias("profiles"))
        .select(*by, inline("profiles"))
        .filter("n > 0")
        .selectExpr(
            *by,
            "feature",
            "n",
            "min_value",
            "q[0] AS q1",
            "q[1] AS median",
            "q[2] AS q3",
            "max_value",
        )
    )


def describe_counts(
    counts: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute summary statistics per group from a frequency table of ``value`` and its count ``n_rows``.

    Returns ``n``, ``mean``, the sample ``stddev``, ``min_value``, exact interpolated quartiles,
    ``max_value`` and any ``extra_aggs``. Spark's exact ``percentile`` holds all of a group's
    distinct values in one task; a distributed cumulative count avoids that limit.
    """
    totals = {"upto": "n_rows", "total": expr("n_rows * value")}

    def build_quantile_sql(probability: float) -> str:
        position = f"({probability}D * (upto_all - 1))"
        lower, upper = (
            f"min(if(upto > {round_fn}{position}, value, NULL))"
            for round_fn in ("floor", "ceil")
        )
        return f"{lower} + max({position} % 1) * ({upper} - {lower})"

    stat_exprs = {
        "n": "sum(n_rows)",
        "mean": "max(total_all / upto_all)",
        "stddev": "sqrt(try_divide(sum(n_rows * pow(value - total_all / upto_all, 2)), sum(n_rows) - 1))",
        "min_value": "min(value)",
        **{
            name: build_quantile_sql(probability)
            for name, probability in QUARTILES.items()
        },
        "max_value": "max(value)",
    }
    cumulative = running_totals(counts, ["value"], totals, by)
    return cumulative.groupBy(*by).agg(
        *[expr(f"{sql} AS {name}") for name, sql in stat_exprs.items()], *extra_aggs
    )


def number_counts(
    df: DataFrame, columns: Expressions | Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the frequency ``n_rows`` of each non-null ``value`` per ``feature``."""
    values = melt(df, columns, by).filter("value IS NOT NULL")
    return values.groupBy(*by, "feature", "value").agg(count("*").alias("n_rows"))


def describe_numeric(
    df: DataFrame, columns: Sequence[str], mean_conditions: Expressions | None = None
) -> DataFrame:
    """Return the ``describe_counts`` statistics for each ``feature``, plus its mean under each named condition."""
    conditions = dict(mean_conditions or {})
    flagged = df.selectExpr(
        *map(ident, columns),
        *[f"{sql} AS _in_{name}" for name, sql in conditions.items()],
    )
    counts = number_counts(flagged, columns, [f"_in_{name}" for name in conditions])
    conditional_means = [
        expr(
            f"sum(if(_in_{name}, n_rows * value, NULL)) / sum(if(_in_{name}, n_rows, NULL)) AS {name}"
        )
        for name in conditions
    ]
    stats = describe_counts(counts, ["feature"], *conditional_means)
    return complete(
        stats, "feature string", [(column,) for column in columns], {"n": 0}
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Return each column's data type and null count, along with the table's row count."""
    counts = df.selectExpr(
        "count(*) AS _rows",
        *[f"count({ident(name)}) AS {ident(name)}" for name in df.columns],
    )
    row_exprs = [
        {
            "column_name": literal(name),
            "data_type": literal(dtype),
            "n_rows": "_rows",
            "n_null": f"_rows - {ident(name)}",
        }
        for name, dtype in df.dtypes
    ]
    return expand_rows(counts, row_exprs)


def column_profile(df: DataFrame) -> DataFrame:
    """Return each column's data type, null count and exact distinct count, flagging constants and identifiers."""
    grouped_counts = level_counts(df, df.columns).groupBy(
        col("feature").alias("column_name")
    )
    profile = grouped_counts.agg(
        expr("sum(if(level IS NULL, n, 0)) AS n_null"),
        count("level").alias("n_distinct"),
        expr(
            "CASE WHEN count(level) <= 1 THEN 'constant' WHEN count(level) = sum(n) THEN 'identifier'"
            " ELSE 'informative' END AS verdict"
        ),
    )
    empty_table_defaults = {"n_null": 0, "n_distinct": 0, "verdict": "constant"}
    schema_df = small_frame(
        df.sparkSession, df.dtypes, "column_name string, data_type string"
    )
    return schema_df.join(profile, "column_name", "left").fillna(empty_table_defaults)


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count ``n`` and ``share`` of each non-null ``level`` per ``feature``."""
    counts = level_counts(df, columns).filter("level IS NOT NULL")
    totals = counts.groupBy("feature").agg(F.sum("n").alias("total"))
    return counts.join(broadcast(totals), "feature").selectExpr(
        "feature", "level", "n", "n / total AS share"
    )


def crosstabs(
    df: DataFrame,
    columns: Sequence[str],
    label_col: str,
    classes: Mapping[str, str | int],
) -> DataFrame:
    """Cross-tabulate each ``feature`` and ``level`` against a label, with one count column per named class."""
    levels = melt_levels(
        df.filter(col(label_col).isin(*classes.values())), columns, [label_col]
    )
    class_counts = [
        count_if(col(label_col) == value).alias(name) for name, value in classes.items()
    ]
    return (
        levels.filter("level IS NOT NULL")
        .groupBy("feature", "level")
        .agg(*class_counts)
    )


def histograms(df: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """Return equal-width bin edges and counts, including empty bins, for each ``feature`` with non-null values."""
    summaries = summarize_numbers(df, columns)
    edges = [
        (
            column,
            bin_id,
            *(
                stats.minimum + (stats.maximum - stats.minimum) * i / bins
                for i in (bin_id - 1, bin_id)
            ),
        )
        for column, stats in summaries.items()
        if stats.n_values
        for bin_id in range(1, bins + 1)
    ]
    binned = {
        column: f"if({ident(column)} IS NULL, NULL, {stats.bin(bins)})"
        for column, stats in summaries.items()
    }
    counts = (
        melt(df, binned, value="bin", value_type="int")
        .groupBy("feature", "bin")
        .agg(count("*").alias("n"))
    )
    all_bins = small_frame(
        df.sparkSession,
        edges,
        "feature string, bin int, lower_edge double, upper_edge double",
    )
    return all_bins.join(counts, ["feature", "bin"], "left").fillna({"n": 0})


def mean_intervals(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Return the mean and 95% confidence interval per ``level`` for each ``(measure, group_column)`` pair."""
    row_exprs = [
        {
            "measure": literal(measure),
            "group_column": literal(group_col),
            "level": f"string({ident(group_col)})",
            "value": f"double({ident(measure)})",
        }
        for measure, group_col in pairs
    ]
    mean = avg("value")
    margin = Z_95 * stddev_samp("value") / sqrt(count("*"))
    return (
        expand_rows(df, row_exprs)
        .filter(isnotnull("level") & isnotnull(finite_or_null(col("value"))))
        .groupBy("measure", "group_column", "level")
        .agg(
            count("*").alias("n"),
            mean.alias("mean"),
            (mean - margin).alias("ci_low"),
            (mean + margin).alias("ci_high"),
        )
    )


def density_curves(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], n_points: int = 100
) -> DataFrame:
    """Compute quartiles and a Gaussian kernel density estimate for each group and ``feature``.

    The bandwidth follows Scott's rule, and the curve extends two bandwidths beyond the data. Values are
    pre-aggregated, so the kernel is evaluated once per distinct value. Null groups and groups with fewer
    than two distinct values are excluded.
    """
    keys = [*by, "feature"]
    counts = materialize(number_counts(df, columns, by))
    group_stats = (
        describe_counts(counts, keys)
        .filter("min_value < max_value")
        .withColumn("h", expr("stddev * pow(n, -0.2D)"))
        .withColumn("start", expr("min_value - 2 * h"))
        .selectExpr(
            *keys,
            *QUARTILES,
            "n",
            "h",
            "start",
            f"(max_value + 2 * h - start) / {n_points - 1} AS step",
        )
    )
    kernel = f"n_rows * exp(-pow((x - value) / h, 2) / 2) / (n * h * {literal(math.sqrt(2 * math.pi))})"
    return (
        Lookup(group_stats, keys, "n")
        .attach(counts.repartition(get_compute_partitions(df.sparkSession)))
        .filter("h IS NOT NULL")
        .withColumn("point", explode(sequence(lit(0), lit(n_points - 1))))
        .withColumn("x", expr("start + point * step"))
        .groupBy(*keys, "point")
        .agg(
            F.max("x").alias("x"),
            expr(f"if(sum({kernel}) < 1e-12, 0, sum({kernel})) AS density"),
            *[F.max(name).alias(name) for name in QUARTILES],
        )
    )


def linear_trends(df: DataFrame, x_col: str, y_cols: Sequence[str]) -> DataFrame:
    """Fit a least-squares line for each ``feature`` in ``y_cols`` against ``x_col``; undefined statistics are null."""
    points = melt(
        df.withColumn("_x", col(x_col).cast("double")), y_cols, ["_x"]
    ).dropna()
    x_varies, y_varies = (F.min(column) < F.max(column) for column in ("_x", "value"))
    fitted = points.groupBy("feature").agg(
        count("*").alias("n"),
        when(x_varies, regr_slope("value", "_x")).alias("slope"),
        when(x_varies, regr_intercept("value", "_x")).alias("intercept"),
        when(x_varies & y_varies, regr_r2("value", "_x")).alias("r_squared"),
    )
    return complete(fitted, "feature string", [(y_col,) for y_col in y_cols], {"n": 0})
