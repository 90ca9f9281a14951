"""Feature preparation for attrition models: encoding, resampling, feature engineering and selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyworks.features import selection
from tallyworks.features.engineered import engineer_features, select_features
from tallyworks.features.inputs import SparseInput, explode_features
from tallyworks.models.base import Learner
from tallyworks.models.bayes import GaussianBayes
from tallyworks.models.logistic import LinearModel
from tallyworks.operators.sampling import (
    bootstrap_counts,
    class_sizes,
    upsample_minority,
)
from tallyworks.plans.attrition.employees import (
    CATEGORICAL,
    KEY,
    NUMERIC,
    SEED,
    Employees,
)
from tallyworks.runtime import small_frame
from tallyworks.sources.warehouse import Warehouse

# Sample sizes as multiples of the training set: one 1x sample per ensemble member, plus one 10x sample.
BOOTSTRAP_FACTORS = (1, 1, 1, 1, 1, 10)


def attrition_model_input(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Impute, scale and one-hot encode all labelled employees, using parameters fitted on the training rows.

    The fitted parameters are saved to the ``output`` warehouse and can be restored with ``SparseInput.load``.
    """
    employees = Employees.read(spark, sf_dir)
    preprocessor = SparseInput.fit(employees.training(), NUMERIC, CATEGORICAL)
    preprocessor.save(Warehouse(spark, output))
    return preprocessor.rows(employees.labelled(), [KEY, "label", "is_test"])


def attrition_upsample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the training rows in random order, with the minority class upsampled to match the majority."""
    return upsample_minority(
        Employees.read(spark, sf_dir).training().select(KEY, "label"), KEY, SEED
    )


def attrition_bootstrap(
    spark: SparkSession, sf_dir: str, factors: Sequence[int] = BOOTSTRAP_FACTORS
) -> DataFrame:
    """Return the number of times each training row appears in each bootstrap sample."""
    return bootstrap_counts(
        Employees.read(spark, sf_dir).training(), KEY, factors, SEED
    )


def attrition_model_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute feature importances from a random forest, boosted trees and sparse logistic regression."""
    employees = Employees.read(spark, sf_dir)
    with employees.training_set(employees.fit_input()) as train_set:
        return selection.model_importance(train_set)


def attrition_importance_vote(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify features that score above a random-noise baseline on at least three of four importance measures."""
    employees = Employees.read(spark, sf_dir)
    with employees.training_set(employees.fit_input()) as train_set:
        return selection.importance_vote(train_set, seed=SEED)


def attrition_recursive_elimination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the numeric features by recursive feature elimination with sparse logistic regression."""
    employees = Employees.read(spark, sf_dir)
    with employees.training_set(
        employees.fit_input(categorical=()), balanced=False
    ) as train_set:
        steps = selection.eliminate_recursively(train_set)
    rows = [
        (
            step.feature,
            step.rank,
            (
                step.model.weights[step.place]
                if isinstance(step.model, LinearModel)
                else None
            ),
        )
        for step in steps
    ]
    return small_frame(spark, rows, "feature string, rk int, weight double")


def attrition_forward_selection(
    spark: SparkSession,
    sf_dir: str,
    learner: Learner = GaussianBayes(),
    k: int = 10,
    forward: bool = True,
    n_folds: int = 5,
) -> DataFrame:
    """Return numeric features in the order sequential selection adds them, or removes them if ``forward=False``.

    The result is empty unless every fold contains both classes.
    """
    employees = Employees.read(spark, sf_dir)
    with employees.training_set(
        employees.fit_input(categorical=()), n_folds, balanced=False
    ) as train_set:
        folds_have_both_classes = len(class_sizes(train_set.frame)) == 2 * n_folds
        steps = (
            selection.select_sequentially(train_set, learner, k, forward)
            if folds_have_both_classes
            else []
        )
    rows = [(step_number, *step) for step_number, step in enumerate(steps, start=1)]
    return small_frame(spark, rows, "step int, feature string, score double")


def attrition_backward_selection(
    spark: SparkSession, sf_dir: str, k: int = 10
) -> DataFrame:
    """Return the numeric features that sequential backward selection removes, in order, until ``k`` remain."""
    return attrition_forward_selection(spark, sf_dir, k=k, forward=False)


def attrition_engineered_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the selected engineered features for all labelled employees, fitted on the training rows only."""
    employees = Employees.read(spark, sf_dir)
    train_df = employees.training()
    features = select_features(
        engineer_features(train_df, KEY, NUMERIC, CATEGORICAL, seed=SEED),
        train_df,
        KEY,
        SEED,
    )
    id_cols = [KEY, "label", "is_test"]
    return explode_features(
        employees.labelled().select(*id_cols, features.column()),
        features.names,
        id_cols,
    )
