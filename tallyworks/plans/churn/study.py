"""End-to-end churn study: cross-validation and holdout evaluation of three feature sets under three penalties."""

from __future__ import annotations

from functools import partial
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr

from tallyworks.features.inputs import ExpressionFeatures
from tallyworks.functions.sqltext import ident, literal
from tallyworks.models import evaluation
from tallyworks.models.base import FitSpec, with_scores
from tallyworks.models.logistic import PENALTIES, Logistic
from tallyworks.models.training import training_set
from tallyworks.models.validation import fold_report, out_of_fold
from tallyworks.operators.reshape import complete, expand_rows
from tallyworks.plans.churn.modelling import (
    FEATURE_SETS,
    coefficients,
    build_feature_sets,
)
from tallyworks.plans.churn.subscribers import KEY, N_FOLDS, SCALED_COLUMNS, Subscribers
from tallyworks.runtime import run_concurrently, materialize, small_frame
from tallyworks.sources.exports import load_csv
from tallyworks.sources.warehouse import Warehouse, make_unique_key_check

SUBSCRIBER_TYPES = {
    KEY: "string",
    "senior_citizen": "int",
    "tenure": "int",
    **dict.fromkeys(SCALED_COLUMNS, "double"),
}

MODEL_KEYS = ["feature_set", "penalty"]
_MODEL_SCHEMA = "feature_set string, penalty string"


def run_churn_study(csv_path: str, warehouse: Warehouse) -> DataFrame:
    """Read subscribers from CSV, fit nine logistic models, and return their evaluation metrics.

    All 99 fits (each model on ten folds and on the full training set) share their passes over the data.
    In addition to that ``summary``, the study writes the typed ``subscribers`` and their ``unreadable_values``, the
    ``coefficients``, the out-of-fold ``roc_points``, ``cv_confusion`` and ``cv_report`` at four thresholds on the
    retention probability, and the holdout's ``test_confusion`` and ``test_report``.
    """
    subscribers = Subscribers(
        load_csv(
            csv_path,
            SUBSCRIBER_TYPES,
            warehouse,
            "subscribers",
            make_unique_key_check(KEY),
        )
    )
    coefficients_df, cv_scores_df, test_scores_df = _fit_and_score(subscribers)

    threshold_keys = [*MODEL_KEYS, "threshold"]
    threshold_counts_df = evaluation.confusion_counts(
        evaluation.at_thresholds(cv_scores_df), threshold_keys
    )
    ranked_df, cv_confusion_df, test_confusion_df = run_concurrently(
        warehouse.spark,
        partial(evaluation.ranked_scores, cv_scores_df, MODEL_KEYS),
        partial(warehouse.replace, "cv_confusion", threshold_counts_df),
        partial(
            warehouse.replace,
            "test_confusion",
            evaluation.confusion_counts(test_scores_df, MODEL_KEYS),
        ),
    )
    tables = {
        "summary": _summarize_models(cv_scores_df, ranked_df, test_scores_df),
        "coefficients": coefficients_df,
        "roc_points": evaluation.roc_curve(ranked_df, MODEL_KEYS),
        "cv_report": evaluation.class_report(cv_confusion_df, (0, 1), threshold_keys),
        "test_report": evaluation.class_report(test_confusion_df, (0, 1), MODEL_KEYS),
    }
    return warehouse.replace_all(tables)["summary"]


def _fit_and_score(subscribers: Subscribers) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Fit all models and return their coefficients, out-of-fold scores and holdout scores."""
    spark = subscribers.rows.sparkSession
    feature_sets = build_feature_sets(subscribers)
    features = ExpressionFeatures({**feature_sets["all"], **feature_sets["kept"]})
    specs = {
        f"{name} {penalty}": FitSpec(
            Logistic(penalty),
            columns=tuple(map(features.names.index, feature_sets[name])),
        )
        for name, penalty in product(FEATURE_SETS, PENALTIES)
    }

    def unpivot_scores(scored_df: DataFrame, *passthrough_columns: str) -> DataFrame:
        row_exprs = [
            {**dict(zip(MODEL_KEYS, map(literal, name.split()))), "score": ident(name)}
            for name in specs
        ]
        long_df = expand_rows(
            materialize(scored_df.select(*passthrough_columns, *specs)),
            row_exprs,
            passthrough_columns,
        )
        return long_df.withColumn("prediction", evaluation.predict_label("score"))

    with training_set(
        subscribers.folded_training(), KEY, features, N_FOLDS
    ) as train_set:
        train_set.fit(
            *[
                spec._replace(held_out=fold)
                for spec in specs.values()
                for fold in (0, *train_set.folds)
            ]
        )
        models = dict(zip(specs, train_set.fit(*specs.values())))
        cv_scores_df, test_scores_df = run_concurrently(
            spark,
            partial(unpivot_scores, out_of_fold(train_set, specs), "label", "fold"),
            partial(
                unpivot_scores,
                with_scores(
                    subscribers.test().select("label", features.column()), models
                ),
                "label",
            ),
        )
    terms = [
        (*name.split(), *term)
        for name in models
        for term in coefficients(models[name], features.names).items()
    ]
    return (
        small_frame(spark, terms, f"{_MODEL_SCHEMA}, term string, coefficient double"),
        cv_scores_df,
        test_scores_df,
    )


def _summarize_models(
    cv_scores_df: DataFrame, ranked_df: DataFrame, test_scores_df: DataFrame
) -> DataFrame:
    folds_by_model = fold_report(cv_scores_df, MODEL_KEYS).groupBy(*MODEL_KEYS)
    cv_metrics_df = folds_by_model.agg(
        F.sum("n_rows").alias("n_train"), avg("accuracy").alias("cv_accuracy")
    )
    auc_df = evaluation.roc_area(ranked_df, MODEL_KEYS).selectExpr(
        *MODEL_KEYS, "auc AS cv_auc"
    )
    test_metrics_df = test_scores_df.groupBy(*MODEL_KEYS).agg(
        expr("count(*) AS n_test"),
        expr("avg(int(label = prediction)) AS test_accuracy"),
    )
    return (
        complete(cv_metrics_df, _MODEL_SCHEMA, product(FEATURE_SETS, PENALTIES))
        .join(auc_df, MODEL_KEYS, "left")
        .join(test_metrics_df, MODEL_KEYS, "left")
        .fillna({"n_train": 0, "n_test": 0})
        .select(
            *MODEL_KEYS, "n_train", "n_test", "cv_accuracy", "cv_auc", "test_accuracy"
        )
    )
