"""The subscriber table: column definitions, cleaning, and the holdout and cross-validation splits."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyworks.functions.hashing import in_holdout
from tallyworks.functions.parsing import coerce_numeric, finite_or_null
from tallyworks.functions.strings import yes_no_flag
from tallyworks.operators.encoding import label_encode
from tallyworks.operators.profiling import crosstabs, histograms, mean_intervals
from tallyworks.operators.reshape import union_all
from tallyworks.operators.sampling import assign_stratified_folds
from tallyworks.operators.scaling import NumberSummary, summarize_numbers
from tallyworks.sources.exports import load_exports
from tallyworks.sources.landing import TableLanding
from tallyworks.sources.tables import read_table
from tallyworks.sources.warehouse import Warehouse

KEY = "customer_id"
SCALED_COLUMNS = ("monthly_charges", "total_charges")
NUMERIC_COLUMNS = ("tenure", *SCALED_COLUMNS)
CATEGORICAL_COLUMNS = (
    "senior_citizen",
    "gender",
    "partner",
    "dependents",
    "phone_service",
    "multiple_lines",
    "internet_service",
    "online_security",
    "online_backup",
    "device_protection",
    "tech_support",
    "streaming_tv",
    "streaming_movies",
    "contract",
    "paperless_billing",
    "payment_method",
)

# Features that remain after dropping the highly collinear ones.
SELECTED_NUMERIC = ("tenure", "monthly_charges")
SELECTED_CATEGORICAL = (
    "senior_citizen",
    "gender",
    "partner",
    "multiple_lines",
    "contract",
    "paperless_billing",
)

# (measure, grouping column) pairs for comparing group means.
MEASURE_GROUP_PAIRS = (
    ("tenure", "churn"),
    ("tenure", "multiple_lines"),
    ("tenure", "internet_service"),
    ("monthly_charges", "contract"),
)

TEST_FRACTION = 0.2
N_FOLDS = 10
SPLIT_SEED = 10

EXPORT_FILE_PATTERN = "subscriber_export.csv"


def with_parsed_charges(raw_df: DataFrame) -> DataFrame:
    """Parse both charge columns as numbers, replacing unparseable or non-finite values with null."""
    total = coerce_numeric("total_charges")
    return raw_df.withColumns(
        {
            "monthly_charges": finite_or_null(col("monthly_charges")),
            "total_charges": total,
        }
    )


class Subscribers:
    """Subscriber data with parsed charges, a 0/1 ``label`` (null unless churn is Yes or No) and ``is_test``."""

    def __init__(self, raw_df: DataFrame):
        derived_columns = {
            "label": yes_no_flag("churn"),
            "is_test": in_holdout(KEY, TEST_FRACTION, SPLIT_SEED),
        }
        self.rows = with_parsed_charges(raw_df).withColumns(derived_columns)

    @classmethod
    def read(cls, spark: SparkSession, sf_dir: str) -> Subscribers:
        return cls(read_table(spark, sf_dir, "subscribers"))

    @cached_property
    def summaries(self) -> dict[str, NumberSummary]:
        return summarize_numbers(self.rows, NUMERIC_COLUMNS)

    @property
    def numbers(self) -> dict[str, str]:
        """SQL expressions for the numeric features: all are mean-imputed, and the charges are min-max scaled."""
        return {
            name: summary.minmax() if name in SCALED_COLUMNS else summary.filled()
            for name, summary in self.summaries.items()
        }

    @property
    def kept_numbers(self) -> dict[str, str]:
        """SQL expressions for the selected numeric features. An all-null column becomes the constant 0."""
        return {name: f"coalesce({self.numbers[name]}, 0)" for name in SELECTED_NUMERIC}

    def training(self) -> DataFrame:
        return self.rows.filter("label IS NOT NULL AND NOT is_test")

    def folded_training(self) -> DataFrame:
        """Return the training rows with a ``fold`` column, stratified by label."""
        return assign_stratified_folds(
            self.training(), KEY, N_FOLDS, SPLIT_SEED, ["label"]
        )

    def test(self) -> DataFrame:
        return self.rows.filter("label IS NOT NULL AND is_test")


def churn_prepare(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse and impute the numeric features, scale the charges, and label-encode the categorical features and churn."""
    subscribers = Subscribers.read(spark, sf_dir)
    return label_encode(subscribers.rows, CATEGORICAL_COLUMNS).selectExpr(
        KEY,
        *[f"{sql} AS {name}" for name, sql in subscribers.numbers.items()],
        *[f"{name}_code" for name in CATEGORICAL_COLUMNS],
        "label AS churn_flag",
    )


def churn_holdout_folds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign labelled subscribers to a deterministic 80/20 train/test split, with stratified training folds."""
    subscribers = Subscribers.read(spark, sf_dir)
    labelled_df = union_all([subscribers.folded_training(), subscribers.test()])
    return labelled_df.selectExpr(KEY, "label AS churn_flag", "is_test", "fold")


def churn_crosstabs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count retained and churned subscribers for each tenure value and each level of the categorical features."""
    subscribers_df = read_table(spark, sf_dir, "subscribers")
    return crosstabs(
        subscribers_df,
        ["tenure", *CATEGORICAL_COLUMNS],
        "churn",
        {"n_no": "No", "n_yes": "Yes"},
    )


def churn_histograms(spark: SparkSession, sf_dir: str, bins: int = 10) -> DataFrame:
    """Compute histograms of tenure and both charge columns, ignoring missing or invalid values."""
    return histograms(Subscribers.read(spark, sf_dir).rows, NUMERIC_COLUMNS, bins)


def churn_group_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute mean tenure and monthly charges by group, with 95% confidence intervals."""
    return mean_intervals(read_table(spark, sf_dir, "subscribers"), MEASURE_GROUP_PAIRS)


def export_schema_inference(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Load the landed subscriber exports into the warehouse with an inferred schema, and return the column types."""
    landing = TableLanding(read_table(spark, sf_dir, "landed_files"))
    return load_exports(
        landing, EXPORT_FILE_PATTERN, Warehouse(spark, output), "subscriber_exports"
    )
