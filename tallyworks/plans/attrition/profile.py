"""Profiling of the employee table, and association tests between features and against attrition."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyworks.features.screening import chi_square_selection
from tallyworks.functions.distributions import SIGNIFICANCE
from tallyworks.operators import profiling
from tallyworks.operators.scaling import minmax_expressions
from tallyworks.plans.attrition.employees import CATEGORICAL, KEY, NUMERIC, Employees
from tallyworks.runtime import run_concurrently
from tallyworks.sources.tables import read_table
from tallyworks.stats.anova import levene_pairs
from tallyworks.stats.contingency import chi_square_pairs, information_about
from tallyworks.stats.correlation import pearson_pairs, spearman_pairs

DENSITY_FEATURES = ("age", "monthly_income", "years_at_company")

# Minimum mutual information with attrition, in nats, for a feature to be selected.
MIN_MUTUAL_INFORMATION = 0.01


def employee_numeric_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the count, mean, stddev, range, quartiles and means by attrition of each non-key integer column."""
    employees_df = read_table(spark, sf_dir, "employees")
    columns = [
        name
        for name, dtype in employees_df.dtypes
        if dtype in ("int", "bigint") and name != KEY
    ]
    group_filters = {
        "mean_left": "attrition = 'Yes'",
        "mean_stayed": "attrition = 'No'",
    }
    return profiling.describe_numeric(
        employees_df, columns, group_filters
    ).withColumnRenamed("feature", "column_name")


def employee_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each column's type, null count and distinct count, flagging constant and identifier columns."""
    return profiling.column_profile(read_table(spark, sf_dir, "employees"))


def employee_histograms(spark: SparkSession, sf_dir: str, bins: int = 10) -> DataFrame:
    """Compute a histogram of each numeric feature."""
    return profiling.histograms(read_table(spark, sf_dir, "employees"), NUMERIC, bins)


def employee_value_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the count and proportion of each level of attrition and of the categorical features."""
    counts_df = profiling.value_counts(
        read_table(spark, sf_dir, "employees"), ["attrition", *CATEGORICAL]
    )
    return counts_df.withColumnRenamed("feature", "column_name")


def attrition_group_density(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute quartiles and kernel densities of age, income and years at the company, by gender and attrition."""
    return profiling.density_curves(
        Employees.read(spark, sf_dir).labelled(),
        DENSITY_FEATURES,
        ["gender", "attrition"],
    )


def employee_rank_correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return Spearman's rho, its p-value and Pearson's r for each pair of numeric features."""
    employees = Employees.read(spark, sf_dir)
    imputed = {name: summary.filled() for name, summary in employees.numbers.items()}
    pearson_df, spearman_df = run_concurrently(
        spark,
        partial(pearson_pairs, employees.rows, imputed),
        partial(spearman_pairs, employees.rows, KEY, imputed),
    )
    join_keys = ["column_a", "column_b"]
    spearman_df = spearman_df.selectExpr(*join_keys, "r AS spearman_rho", "p_value")
    return pearson_df.selectExpr(*join_keys, "r AS pearson_r").join(
        spearman_df, join_keys
    )


def employee_levene_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run Levene's test for equal variances on each pair of min-max scaled numeric features."""
    employees = Employees.read(spark, sf_dir)
    levene_df = levene_pairs(employees.rows, minmax_expressions(employees.numbers))
    return levene_df.withColumn("unequal", col("p_value") < SIGNIFICANCE)


def employee_chi2_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a chi-square test of independence on each pair of categorical features."""
    chi2_df = chi_square_pairs(read_table(spark, sf_dir, "employees"), CATEGORICAL)
    return chi2_df.withColumn("dependent", col("p_value") < SIGNIFICANCE)


def attrition_chi2_select(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a chi-square test of each feature against attrition and flag the features to keep."""
    employees = Employees.read(spark, sf_dir)
    return chi_square_selection(employees.rows, employees.attributes, "label")


def attrition_mutual_information(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each feature's mutual information with attrition and flag the features to keep."""
    employees = Employees.read(spark, sf_dir)
    mutual_info_df = information_about(employees.rows, employees.attributes, "label")
    return mutual_info_df.withColumn(
        "keep", col("information") >= MIN_MUTUAL_INFORMATION
    )
