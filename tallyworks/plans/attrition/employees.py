"""The employee dataset: key and feature columns, and the train/test split."""

from __future__ import annotations

from contextlib import AbstractContextManager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallyworks.features.inputs import ModelInput
from tallyworks.features.screening import discretize_features
from tallyworks.functions.hashing import in_holdout
from tallyworks.functions.strings import yes_no_flag
from tallyworks.models.training import FeatureSet, TrainingSet, training_set
from tallyworks.operators.encoding import Levels, fit_levels
from tallyworks.operators.sampling import assign_block_folds, assign_stratified_folds
from tallyworks.operators.scaling import NumberSummary, summarize_numbers
from tallyworks.sources.tables import read_table

KEY = "employee_number"
NUMERIC = (
    "age",
    "daily_rate",
    "distance_from_home",
    "hourly_rate",
    "monthly_income",
    "monthly_rate",
    "num_companies_worked",
    "percent_salary_hike",
    "total_working_years",
    "training_times_last_year",
    "years_at_company",
    "years_in_current_role",
    "years_since_last_promotion",
    "years_with_curr_manager",
)
NOMINAL = (
    "business_travel",
    "department",
    "education_field",
    "gender",
    "job_role",
    "marital_status",
    "over_time",
)
ORDINAL = (
    "education",
    "environment_satisfaction",
    "job_involvement",
    "job_level",
    "job_satisfaction",
    "performance_rating",
    "relationship_satisfaction",
    "stock_option_level",
    "work_life_balance",
)
CATEGORICAL = (*NOMINAL, *ORDINAL)

TEST_FRACTION = 0.25
SEED = 20


class Employees:
    """Raw employee records with a 0/1 ``label`` (null unless attrition is Yes or No) and an ``is_test`` flag.

    The properties cover all employees and are for exploratory analysis. Models are fitted on ``training`` rows only.
    """

    def __init__(self, df: DataFrame):
        self.rows = df.withColumns(
            {
                "label": yes_no_flag("attrition"),
                "is_test": in_holdout(KEY, TEST_FRACTION, SEED),
            }
        )

    @classmethod
    def read(cls, spark: SparkSession, sf_dir: str, spread: bool = False) -> Employees:
        return cls(read_table(spark, sf_dir, "employees", spread))

    @cached_property
    def numbers(self) -> dict[str, NumberSummary]:
        return summarize_numbers(self.rows, NUMERIC)

    @cached_property
    def levels(self) -> dict[str, Levels]:
        return fit_levels(self.rows, CATEGORICAL)

    @property
    def scaled_numbers(self) -> dict[str, str]:
        """SQL expressions for the numeric features, imputed and scaled to [0, 1]; 0 for an all-null feature."""
        return {
            name: summary.minmax() if summary.n_values else "0D"
            for name, summary in self.numbers.items()
        }

    @property
    def attributes(self) -> dict[str, str]:
        """SQL expressions for all features as categoricals, with numeric features binned."""
        return discretize_features(self.numbers, CATEGORICAL)

    def labelled(self) -> DataFrame:
        return self.rows.filter("label IS NOT NULL")

    def training(self) -> DataFrame:
        return self.labelled().filter("NOT is_test")

    def fit_input(self, categorical: tuple[str, ...] = CATEGORICAL) -> ModelInput:
        """Fit imputation values, scaling ranges and category levels on the training rows."""
        return ModelInput.fit(self.training(), NUMERIC, categorical)

    def folded_training(self, n_folds: int, stratified: bool = True) -> DataFrame:
        """Return the training rows with a ``fold`` column, either stratified by label or split into blocks."""
        if stratified:
            return assign_stratified_folds(
                self.training(), KEY, n_folds, SEED, ["label"]
            )
        return assign_block_folds(self.training(), KEY, n_folds, SEED)

    def training_set(
        self,
        features: FeatureSet,
        n_folds: int = 0,
        balanced: bool = True,
        n_bags: int = 0,
        stratified: bool = True,
    ) -> AbstractContextManager[TrainingSet]:
        """Return a context manager that yields the training set, prepared for model fitting."""
        train_df = (
            self.folded_training(n_folds, stratified) if n_folds else self.training()
        )
        return training_set(train_df, KEY, features, n_folds, balanced, n_bags, SEED)

    def test(self, features: FeatureSet) -> DataFrame:
        """Return the key, ``label`` and ``features`` of the test set."""
        return self.labelled().filter("is_test").select(KEY, "label", features.column())
