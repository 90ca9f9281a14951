"""Churn risk scoring for all subscribers. Training and scoring are separate jobs that share only the model table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyworks.errors import require
from tallyworks.features.inputs import ExpressionFeatures
from tallyworks.functions.sqltext import ident, literal, weighted_sum
from tallyworks.models.base import FitSpec
from tallyworks.models.evaluation import predict_label
from tallyworks.models.logistic import Logistic
from tallyworks.models.training import training_set
from tallyworks.operators.encoding import attach_by_level, fit_levels, one_hot
from tallyworks.operators.joins import Lookup
from tallyworks.plans.churn.modelling import INTERCEPT, coefficients
from tallyworks.plans.churn.subscribers import (
    CATEGORICAL_COLUMNS,
    KEY,
    SCALED_COLUMNS,
    Subscribers,
    with_parsed_charges,
)
from tallyworks.runtime import run_concurrently, small_frame
from tallyworks.sources.warehouse import Warehouse, make_unique_key_check

MODEL_TABLE = "churn_model"
SCORE_TABLE = "churn_scores"

# A numeric term adds coefficient * (coalesce(value, fill) - origin) / unit to the log odds.
# A categorical level adds its coefficient.
_TERMS_SCHEMA = "column_name string, level string, n bigint, fill double, origin double, unit double, coefficient double"


def fit_churn_model(
    subscribers: Subscribers, warehouse: Warehouse, learner: Logistic = Logistic()
) -> DataFrame:
    """Fit a logistic regression on all features of the training set and write it to ``churn_model``.

    The table has one row per term with all parameters needed for scoring. It is empty if the training set is
    missing a class.
    """
    tasks = lambda: subscribers.numbers, lambda: fit_levels(
        subscribers.rows, CATEGORICAL_COLUMNS
    )
    numeric_exprs, levels = run_concurrently(warehouse.spark, *tasks)
    features = ExpressionFeatures(
        {**numeric_exprs, **one_hot(levels.values(), drop_last=True)}
    )
    with training_set(subscribers.training(), KEY, features) as train_set:
        weights = coefficients(train_set.fit(FitSpec(learner))[0], features.names)

    terms = {INTERCEPT: (INTERCEPT, *[None] * 5)}
    for name, summary in subscribers.summaries.items():
        if summary.n_values:
            scale = (
                (summary.minimum, summary.maximum - summary.minimum)
                if name in SCALED_COLUMNS
                else (0.0, 1.0)
            )
            terms[name] = (name, None, summary.n_values, summary.mean, *scale)
    for column, column_levels in levels.items():
        for name, value, n in zip(
            column_levels.indicators(), column_levels.values, column_levels.counts
        ):
            terms[name] = (column, str(value), n, None, None, None)
    rows = [(*term, weights[name]) for name, term in terms.items() if name in weights]
    return warehouse.replace(
        MODEL_TABLE, small_frame(warehouse.spark, rows, _TERMS_SCHEMA).coalesce(1)
    )


def with_churn_risk(raw_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Add ``p_churn`` and ``prediction`` using a stored model. Nothing is refitted and no label is required.

    Missing numeric values are imputed with the stored means. Null or unseen levels add zero to the log odds.
    An empty model yields null scores.
    """
    terms = {
        row.column_name: row
        for row in model_df.filter("level IS NULL").orderBy("column_name").collect()
    }
    intercept = terms.pop(INTERCEPT).coefficient if terms else None
    numeric_exprs = [
        f"coalesce(try_divide(coalesce({ident(name)}, {literal(term.fill)}) - {literal(term.origin)},"
        f" {literal(term.unit)}), 0)"
        for name, term in terms.items()
    ]
    effects = {column: f"_effect_{column}" for column in CATEGORICAL_COLUMNS}
    level_lookup = Lookup(
        model_df.filter("level IS NOT NULL"), ["column_name", "level"], "n"
    )
    joined_df = attach_by_level(
        with_parsed_charges(raw_df), level_lookup, "coefficient", effects
    )

    numeric_sum = weighted_sum(
        numeric_exprs, [term.coefficient for term in terms.values()]
    )
    log_odds = " + ".join(
        [
            literal(intercept),
            numeric_sum,
            *[f"coalesce({effect}, 0)" for effect in effects.values()],
        ]
    )
    scored_df = joined_df.withColumn(
        "p_churn", expr(f"1 / (1 + exp(-({log_odds})))")
    ).drop(*effects.values())
    return scored_df.withColumn("prediction", predict_label("p_churn"))


def score_subscribers(subscribers: Subscribers, warehouse: Warehouse) -> DataFrame:
    """Overwrite ``churn_scores`` with the stored model's scores, failing if a subscriber is missing or duplicated."""

    def validate_scores(written_df: DataFrame) -> None:
        tasks = (
            subscribers.rows.count,
            written_df.count,
            lambda: make_unique_key_check(KEY)(written_df),
        )
        n_subscribers, n_scores, _ = run_concurrently(warehouse.spark, *tasks)
        require(
            n_scores == n_subscribers,
            f"{n_subscribers} subscribers got {n_scores} scores",
        )

    role_expr = "CASE WHEN label IS NULL THEN 'unlabelled' WHEN is_test THEN 'test' ELSE 'train' END AS role"
    scored_df = with_churn_risk(subscribers.rows, warehouse.read(MODEL_TABLE))
    return warehouse.replace(
        SCORE_TABLE,
        scored_df.selectExpr(KEY, role_expr, "p_churn", "prediction"),
        check=validate_scores,
    )


def churn_risk_scoring(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and store the model, then return the churn probability of every subscriber, labelled or not."""
    warehouse = Warehouse(spark, output)
    fit_churn_model(Subscribers.read(spark, sf_dir), warehouse)
    return score_subscribers(Subscribers.read(spark, sf_dir), warehouse)
