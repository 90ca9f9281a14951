"""Evaluation reports for the logged models and their ensembles."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, when

from tallyworks.models import evaluation, voting
from tallyworks.operators.ranking import rank_by
from tallyworks.operators.reshape import complete, melt
from tallyworks.sources.tables import read_table

# Each model's probability column, and its tuned voting weight before softmax.
SCORE_COLUMNS = {
    model: f"p_{model}"
    for model in ("forest", "boosted", "logistic", "bayes", "neural")
}
RAW_WEIGHTS = {
    "p_forest": 0.05,
    "p_boosted": 0.744,
    "p_logistic": 0.05,
    "p_bayes": 0.128,
    "p_neural": 0.741,
}

# Number of features the logged models were trained on.
N_FEATURES = 55


def _read_cases(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "scored_cases").withColumnRenamed(
        "outcome", "label"
    )


def _read_fully_scored_cases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the cases with a valid score from every model. Scoring failures are logged as null, NaN or -1."""
    return _read_cases(spark, sf_dir).filter(
        " AND ".join(f"{col} BETWEEN 0 AND 1" for col in SCORE_COLUMNS.values())
    )


def _read_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the valid scores of labeled cases, unpivoted to one row per model and case."""
    scores = melt(
        _read_cases(spark, sf_dir).filter("label IN (0, 1)"),
        SCORE_COLUMNS,
        ["label"],
        "model",
        "score",
    )
    return scores.filter("score BETWEEN 0 AND 1")


def ensemble_vote(
    spark: SparkSession, sf_dir: str, raw_weights: Mapping[str, float] = RAW_WEIGHTS
) -> DataFrame:
    """Compute the equal-weight vote, weighted vote and pooled probability for each fully scored case."""
    score_cols = list(raw_weights)
    cases = _read_fully_scored_cases(spark, sf_dir).select("case_id", *score_cols)
    for name, score in {
        "equal": voting.equal_vote(score_cols),
        "weighted": voting.weighted_vote(raw_weights),
    }.items():
        cases = cases.withColumns(
            {
                f"{name}_score": score,
                f"{name}_prediction": evaluation.predict_label(score),
            }
        )
    return voting.with_pooled_probability(cases, score_cols).drop(*score_cols)


def ensemble_information_criterion(
    spark: SparkSession, sf_dir: str, n_features: int = N_FEATURES
) -> DataFrame:
    """Compute AIC and AICc for the pooled ensemble, with and without the observed labels."""
    cases = _read_fully_scored_cases(spark, sf_dir).filter("label IN (0, 1)")
    return voting.information_criteria(cases, list(SCORE_COLUMNS.values()), n_features)


def classification_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's precision, recall, F1 and accuracy, per class and averaged."""
    predictions = _read_model_scores(spark, sf_dir).withColumn(
        "prediction", evaluation.predict_label("score")
    )
    return evaluation.class_report(
        evaluation.confusion_counts(predictions, ["model"]), (0, 1), ["model"]
    )


def threshold_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's confusion counts at increasing decision thresholds for class 0."""
    return evaluation.binary_confusion(
        evaluation.at_thresholds(_read_model_scores(spark, sf_dir)),
        ["model", "threshold"],
    )


def roc_precision_recall_curves(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's ROC and precision-recall curves, with one point per distinct score."""
    return evaluation.roc_curve(
        evaluation.ranked_scores(_read_model_scores(spark, sf_dir), ["model"]),
        ["model"],
    )


def model_leaderboard(
    spark: SparkSession, sf_dir: str, raw_weights: Mapping[str, float] = RAW_WEIGHTS
) -> DataFrame:
    """Rank the models and both voting ensembles by ROC AUC on the fully scored cases."""
    votes = {
        "equal_vote": voting.equal_vote(list(raw_weights)),
        "weighted_vote": voting.weighted_vote(raw_weights),
    }
    # Round to nine decimals so floating-point error doesn't break ties between equal sums of different weights.
    cases = _read_fully_scored_cases(spark, sf_dir).withColumns(
        {name: F.round(vote, 9) for name, vote in votes.items()}
    )
    model_cols = {**SCORE_COLUMNS, **{name: name for name in votes}}
    scores = melt(
        cases.filter("label IN (0, 1)"), model_cols, ["label"], "model", "score"
    )
    auc_scores = evaluation.roc_area(
        evaluation.ranked_scores(scores, ["model"]), ["model"]
    )
    leaderboard = complete(
        auc_scores, "model string", [(model,) for model in model_cols], {"n": 0}
    )
    return leaderboard.withColumn("rk", when(isnotnull("auc"), rank_by("auc")))
