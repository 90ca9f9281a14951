"""Exploratory transforms of all employees: scaling, PCA, clustering, outlier detection and association rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyworks.features import clustering, projection, rules
from tallyworks.features.categorical import CategoricalPca
from tallyworks.features.outliers import IsolationForest
from tallyworks.features.power import PowerTransform
from tallyworks.features.screening import BINS, chi_square_selection, weighted_scores
from tallyworks.operators.encoding import one_hot, scaled_codes
from tallyworks.operators.scaling import minmax_expressions, scaled_values
from tallyworks.plans.attrition.employees import (
    CATEGORICAL,
    KEY,
    NUMERIC,
    SEED,
    Employees,
)
from tallyworks.runtime import run_concurrently
from tallyworks.sources.warehouse import Warehouse


def employee_scaled_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the imputed, min-max scaled, standardised and binned values of each employee's numeric features."""
    return scaled_values(Employees.read(spark, sf_dir).rows, NUMERIC, [KEY], BINS)


def employee_power_transform(
    spark: SparkSession, sf_dir: str, passes: int = 2
) -> DataFrame:
    """Fit and apply a power transform ``passes`` times to make the scaled numeric features more Gaussian."""
    employees = Employees.read(spark, sf_dir)
    transform = PowerTransform.fit(
        employees.rows, minmax_expressions(employees.numbers), passes
    )
    return transform.apply(employees.rows, [KEY])


def employee_isolation_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each employee with an isolation forest over all features. Outliers are flagged, not removed."""
    employees = Employees.read(spark, sf_dir, spread=True)
    numeric_exprs, levels = run_concurrently(
        spark, lambda: employees.scaled_numbers, lambda: employees.levels
    )
    forest = IsolationForest.fit(
        employees.rows, KEY, {**numeric_exprs, **one_hot(levels.values())}, seed=SEED
    )
    return forest.score(employees.rows).select(KEY, "score", "flag")


def employee_pca(spark: SparkSession, sf_dir: str, k: int = 7) -> DataFrame:
    """Return each employee's scores on the principal components of the scaled numeric features."""
    employees = Employees.read(spark, sf_dir)
    components = projection.fit_pca(employees.rows, employees.scaled_numbers, k)
    return components.scores(employees.rows, [KEY]).drop("eigenvalue")


def employee_kernel_pca(spark: SparkSession, sf_dir: str, k: int = 20) -> DataFrame:
    """Return each employee's scores from an approximate kernel PCA of the scaled numeric features."""
    employees = Employees.read(spark, sf_dir)
    components = projection.fit_kernel_pca(
        employees.rows, KEY, employees.scaled_numbers, k, seed=SEED
    )
    return components.scores(employees.rows, [KEY]).drop("explained_ratio")


def attrition_fisher_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each employee's score on Fisher's linear discriminant for attrition."""
    employees = Employees.read(spark, sf_dir)
    score = projection.fit_discriminant(
        employees.labelled(), employees.scaled_numbers, "label"
    )
    return employees.rows.select(KEY, score.alias("score"))


def run_categorical_pca(
    employees: Employees, warehouse: Warehouse, k: int = 2
) -> DataFrame:
    """Fit a categorical PCA, quantifying the levels to maximise the variance explained by ``k`` components.

    Writes each employee's quantified values and component scores to ``quantified_employees``.
    """
    levels = {
        name: column_levels.with_mode_fill()
        for name, column_levels in employees.levels.items()
    }
    pca = CategoricalPca.fit(employees.rows, levels, k)
    warehouse.replace("quantified_employees", pca.apply(employees.rows, [KEY]))
    return pca.level_table(warehouse.spark)


def employee_categorical_pca(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Return the optimal level quantifications and the feature loadings from a categorical PCA."""
    return run_categorical_pca(Employees.read(spark, sf_dir), Warehouse(spark, output))


def employee_kmeans_elbow(
    spark: SparkSession, sf_dir: str, max_k: int = 49
) -> DataFrame:
    """Compute the k-means elbow curve for choosing the number of clusters."""
    employees = Employees.read(spark, sf_dir, spread=True)
    return clustering.elbow(employees.rows, KEY, employees.scaled_numbers, max_k, SEED)


def employee_kmeans_features(
    spark: SparkSession, sf_dir: str, k: int = 10
) -> DataFrame:
    """Return each employee's k-means cluster and distance to its centroid."""
    employees = Employees.read(spark, sf_dir)
    return clustering.cluster_features(
        employees.rows, KEY, employees.scaled_numbers, k, SEED
    )


def employee_association_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mine association rules that meet the support and confidence thresholds and have a lift of at least 3."""
    employees = Employees.read(spark, sf_dir)
    return rules.mine_rules(employees.rows, employees.attributes).drop("item_set")


def employee_rule_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the groups of attributes that frequently co-occur in the association rules."""
    employees = Employees.read(spark, sf_dir)
    return rules.attribute_groups(
        rules.mine_rules(employees.rows, employees.attributes),
        len(employees.attributes),
    )


def employee_group_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the sum and product of each employee's scaled values for each attribute group."""
    employees = Employees.read(spark, sf_dir)
    groups, (encoded_df, codes) = run_concurrently(
        spark,
        lambda: rules.mine_groups(employees.rows, employees.attributes),
        lambda: scaled_codes(employees.rows, CATEGORICAL),
    )
    return rules.group_combinations(
        encoded_df, groups, {**employees.scaled_numbers, **codes}, [KEY]
    )


def attrition_chi2_weighted_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum each employee's numeric and categorical features, weighted by chi-square association with attrition."""
    employees = Employees.read(spark, sf_dir)
    chi2_results, (encoded_df, codes) = run_concurrently(
        spark,
        lambda: chi_square_selection(
            employees.rows, employees.attributes, "label"
        ).collect(),
        lambda: scaled_codes(employees.rows, CATEGORICAL),
    )
    return weighted_scores(
        encoded_df,
        {"numeric": employees.scaled_numbers, "categorical": codes},
        chi2_results,
        [KEY],
    )
