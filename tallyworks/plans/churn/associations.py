"""Association tests between subscriber features and against churn."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tallyworks.features.categorical import Correspondence
from tallyworks.features.screening import prune_collinear
from tallyworks.functions.distributions import SIGNIFICANCE
from tallyworks.operators.encoding import fit_levels
from tallyworks.plans.churn.subscribers import (
    CATEGORICAL_COLUMNS,
    SELECTED_CATEGORICAL,
    KEY,
    Subscribers,
)
from tallyworks.sources.warehouse import Warehouse
from tallyworks.stats.anova import (
    one_way_anova,
    point_biserial,
    significant_pairs,
    two_way_anova,
)
from tallyworks.stats.contingency import chi_square_pairs
from tallyworks.stats.correlation import pearson_pairs, compute_vif


def churn_pearson_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the Pearson correlation and its p-value for each pair of numeric features."""
    subscribers = Subscribers.read(spark, sf_dir)
    return pearson_pairs(subscribers.rows, subscribers.numbers)


def churn_vif(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the variance inflation factor (VIF) of each numeric feature."""
    subscribers = Subscribers.read(spark, sf_dir)
    return compute_vif(subscribers.rows, subscribers.numbers)


def churn_chi2_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a chi-square test of independence on each pair of categorical columns, including churn."""
    df = Subscribers.read(spark, sf_dir).rows.withColumn("churn", col("label"))
    return chi_square_pairs(df, [*CATEGORICAL_COLUMNS, "churn"]).withColumn(
        "dependent", col("p_value") < SIGNIFICANCE
    )


def churn_point_biserial(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute point-biserial correlations of the selected numeric features.

    Each is correlated with churn and with every level of the selected categorical features.
    """
    subscribers = Subscribers.read(spark, sf_dir)
    level_corr_df = point_biserial(
        subscribers.rows, subscribers.kept_numbers, SELECTED_CATEGORICAL
    )
    churn_corr_df = point_biserial(
        subscribers.rows.filter("label IS NOT NULL"),
        subscribers.kept_numbers,
        ["churn"],
    )
    corr_df = level_corr_df.unionByName(churn_corr_df.filter("level = 'Yes'"))
    return corr_df.withColumn(
        "significant", expr(f"(p_value <= {SIGNIFICANCE}) IS TRUE")
    )


def churn_significant_pairs(
    spark: SparkSession, sf_dir: str, min_r: float = 0.0
) -> DataFrame:
    """Return the categorical-numeric pairs of selected features to model as interactions, strongest first.

    A pair qualifies if the numeric feature correlates significantly with at least one level.
    """
    subscribers = Subscribers.read(spark, sf_dir)
    return significant_pairs(
        point_biserial(
            subscribers.rows, subscribers.kept_numbers, SELECTED_CATEGORICAL
        ),
        min_r=min_r,
    )


def churn_anova_one_way(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a one-way ANOVA of each selected numeric feature by each selected categorical feature."""
    subscribers = Subscribers.read(spark, sf_dir)
    anova_df = one_way_anova(
        subscribers.rows, subscribers.kept_numbers, SELECTED_CATEGORICAL
    )
    return anova_df.withColumn(
        "significant", expr(f"(p_value < {SIGNIFICANCE}) IS TRUE")
    )


def churn_anova_two_way(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run two-way ANOVAs on the selected numeric features.

    Each tests the effects of churn, one selected categorical feature and their interaction.
    """
    subscribers = Subscribers.read(spark, sf_dir)
    df = subscribers.rows.withColumn("churn", col("label"))
    return two_way_anova(df, subscribers.kept_numbers, SELECTED_CATEGORICAL, "churn")


def churn_collinearity_prune(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Prune features until no strong collinearity remains, reporting the order and reason for each removal."""
    subscribers = Subscribers.read(spark, sf_dir)
    return prune_collinear(
        subscribers.rows, subscribers.numbers, CATEGORICAL_COLUMNS, "label"
    )


def run_mca(
    subscribers: Subscribers, warehouse: Warehouse, dimensions: int = 2
) -> DataFrame:
    """Run a multiple correspondence analysis (MCA) and return the coordinates of all levels, including churn's.

    Drops subscribers with a null categorical feature or label, and writes the row coordinates of the rest to
    ``subscriber_coordinates``.
    """
    complete_df = subscribers.rows.dropna(subset=[*CATEGORICAL_COLUMNS, "label"])
    levels = list(fit_levels(complete_df, [*CATEGORICAL_COLUMNS, "churn"]).values())
    mca = Correspondence.fit(complete_df, levels, dimensions, positive="churn_Yes")
    warehouse.replace("subscriber_coordinates", mca.apply(complete_df, [KEY]))
    return mca.level_coordinates(warehouse.spark)


def churn_mca(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Return two-dimensional MCA coordinates of the feature and churn levels; co-occurring levels lie close."""
    return run_mca(Subscribers.read(spark, sf_dir), Warehouse(spark, output))
